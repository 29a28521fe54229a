SELECT * FROM dim_calendrier
