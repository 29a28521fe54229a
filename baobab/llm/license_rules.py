"""Signatures of licence notices.

A rule is ``label | keyword | regex``. Texts are matched as lower-case words
with single spaces between them and no punctuation, so "Version 2.0" reads
"version 2 0". A regex is only tried on texts that contain its keyword.
``V`` stands for an optional "license", "version", "v" or comma words before a number.
"""

from __future__ import annotations

from typing import NamedTuple


class Rule(NamedTuple):
    priority: int
    label: str
    keyword: str
    regex: str


#: Names of licences with their version: they win over everything they overlap.
VERSIONED = """
agpl-1.0 | affero | affero general public licen[sc]e V1( 0)?
agpl-3.0 | affero | (gnu )?affero general public licen[sc]e V3( 0)?
agpl-3.0 | agpl | (gnu )?agpl ?V3( 0)?
lgpl-2.0 | library | (gnu )?library general public licen[sc]e V2( 0)?
lgpl-2.1 | lesser | (gnu )?lesser general public licen[sc]e V2 1
lgpl-3.0 | lesser | (gnu )?lesser general public licen[sc]e V3( 0)?
lgpl-2.1 | lgpl | (gnu )?lgpl ?V2 1
lgpl-3.0 | lgpl | (gnu )?lgpl ?V3( 0)?
gpl-1.0 | general public | (gnu )?general public licen[sc]e V1( 0)?
gpl-2.0 | general public | (gnu )?general public licen[sc]e V2( 0)?
gpl-3.0 | general public | (gnu )?general public licen[sc]e V3( 0)?
gpl-2.0 | gpl | (gnu )?gpl ?V2( 0)?
gpl-3.0 | gpl | (gnu )?gpl ?V3( 0)?
gfdl-1.1 | documentation | (gnu )?free documentation licen[sc]e V1 1
gfdl-1.2 | documentation | (gnu )?free documentation licen[sc]e V1 2
gfdl-1.3 | documentation | (gnu )?free documentation licen[sc]e V1 3
apache-1.0 | apache | apache (software )?licen[sc]e V1( 0)?
apache-1.1 | apache | apache (software )?licen[sc]e V1 1
apache-2.0 | apache | apache (software )?(licen[sc]e )?V2( 0)?
mpl-1.0 | mozilla | mozilla public licen[sc]e V1( 0)?
mpl-1.1 | mozilla | mozilla public licen[sc]e V1 1
mpl-2.0 | mozilla | mozilla public licen[sc]e V2( 0)?
mpl-2.0 | mpl | mpl ?V2( 0)?
epl-1.0 | eclipse | eclipse public licen[sc]e V1( 0)?
epl-2.0 | eclipse | eclipse public licen[sc]e V2( 0)?
edl-1.0 | eclipse | eclipse distribution licen[sc]e V1( 0)?
cddl-1.0 | common development | common development and distribution licen[sc]e V1( 0)?
cddl-1.1 | common development | common development and distribution licen[sc]e V1 1
cpl-1.0 | common public | common public licen[sc]e V1( 0)?
eupl-1.1 | european union | european union public licen[sc]e V1 1
eupl-1.2 | european union | european union public licen[sc]e V1 2
osl-2.1 | open software | open software licen[sc]e V2 1
osl-3.0 | open software | open software licen[sc]e V3( 0)?
afl-2.1 | academic free | academic free licen[sc]e V2 1
afl-3.0 | academic free | academic free licen[sc]e V3( 0)?
artistic-1.0 | artistic | artistic licen[sc]e V1( 0)?
artistic-2.0 | artistic | artistic licen[sc]e V2( 0)?
bsl-1.0 | boost | boost software licen[sc]e V1( 0)?
busl-1.1 | business source | business source licen[sc]e V1 1
ofl-1.1 | open font | (sil )?open font licen[sc]e V1 1
python-2.0 | python software | python software foundation licen[sc]e V2( 0)?
php-3.01 | php | php licen[sc]e V3 01
zpl-2.1 | zope | zope public licen[sc]e V2 1
lppl-1.3 | latex project | latex project public licen[sc]e V1 3c?
cecill-2.1 | cecill | cecill (free software )?(licen[sc]e )?(agreement )?V2 1
mulan-psl-2.0 | mulan | mulan (permissive software licen[sc]e|psl) V2( 0)?
odc-by-1.0 | open data commons | open data commons attribution licen[sc]e( V1 0)?
odbl-1.0 | open database | (open data commons )?open database licen[sc]e( V1 0)?
pddl-1.0 | public domain dedication | (open data commons )?public domain dedication and licen[sc]e( V1 0)?
sspl-1.0 | server side public | server side public licen[sc]e( V1)?
elastic-2.0 | elastic | elastic licen[sc]e V2( 0)?
bsd-2-clause | bsd | (simplified bsd|bsd (2|two) clause|(2|two) clause bsd)( licen[sc]e)?
bsd-3-clause | bsd | (modified bsd|new bsd|revised bsd|bsd (3|three) clause|(3|three) clause bsd)( licen[sc]e)?
bsd-4-clause | bsd | (original bsd|bsd (4|four) clause|(4|four) clause bsd)( licen[sc]e)?
0bsd | bsd | (zero clause bsd|0bsd|bsd zero clause)( licen[sc]e)?
mit-0 | no attribution | mit no attribution( licen[sc]e)?
cc0-1.0 | cc0 | cc0( 1 0)?( universal)?
cc0-1.0 | creative commons zero | creative commons zero( V1 0)?( universal)?
""".strip().splitlines()

#: Names without a version.
NAMED = """
agpl | affero | (gnu )?affero general public licen[sc]e
lgpl | lesser | (gnu )?lesser general public licen[sc]e
lgpl | library | (gnu )?library general public licen[sc]e
lgpl | lgpl | (gnu )?lgpl
agpl | agpl | (gnu )?agpl
gpl | general public | (gnu )?general public licen[sc]e
gpl | gpl | (gnu )?gpl
gfdl | documentation | (gnu )?free documentation licen[sc]e
apache | apache | apache (software )?licen[sc]e
mpl | mozilla | mozilla public licen[sc]e
epl | eclipse | eclipse public licen[sc]e
cddl | common development | common development and distribution licen[sc]e
eupl | european union | european union public licen[sc]e
osl | open software | open software licen[sc]e
afl | academic free | academic free licen[sc]e
artistic | artistic | artistic licen[sc]e
bsl-1.0 | boost | boost software licen[sc]e
busl | business source | business source licen[sc]e
ofl | open font | (sil )?open font licen[sc]e
python | python software | python software foundation licen[sc]e
php | php | php licen[sc]e
zpl | zope | zope public licen[sc]e
lppl | latex project | latex project public licen[sc]e
cecill | cecill | cecill( free software)?( licen[sc]e)?
bsd | bsd | bsd( style| type)? licen[sc]e
mit | mit licen | mit licen[sc]e
mit | expat | expat licen[sc]e
x11 | x11 | x11 licen[sc]e
isc | isc | isc licen[sc]e
zlib | zlib | zlib( libpng)? licen[sc]e
libpng | libpng | libpng licen[sc]e
curl | curl | curl licen[sc]e
openssl | openssl | openssl licen[sc]e
postgresql | postgresql | postgresql licen[sc]e
ncsa | illinois | university of illinois (ncsa )?(open source )?licen[sc]e
unlicense | unlicense | (the )?unlicense
wtfpl | wtfpl | wtfpl
vim | vim | vim licen[sc]e
ms-pl | microsoft | microsoft public licen[sc]e
ms-rl | microsoft | microsoft reciprocal licen[sc]e
apsl | apple public | apple public source licen[sc]e
ijg | jpeg group | independent jpeg group licen[sc]e
beerware | beerware | beerware( licen[sc]e)?
ruby | ruby | ruby licen[sc]e
json | json | json licen[sc]e
sleepycat | sleepycat | sleepycat licen[sc]e
qpl | q public | q public licen[sc]e
ipl | ibm public | ibm public licen[sc]e
spl | sun public | sun public licen[sc]e
sissl | sun industry | sun industry standards source licen[sc]e
npl | netscape public | netscape public licen[sc]e
lpl | lucent public | lucent public licen[sc]e
rpsl | realnetworks | realnetworks public source licen[sc]e
rscpl | ricoh source | ricoh source code public licen[sc]e
interbase | interbase public | interbase public licen[sc]e
cpal | public attribution | common public attribution licen[sc]e
rpl | reciprocal public | reciprocal public licen[sc]e
ecl | educational community | educational community licen[sc]e
efl | eiffel forum | eiffel forum licen[sc]e
frameworx | frameworx | frameworx (open )?licen[sc]e
motosoto | motosoto | motosoto (open source )?licen[sc]e
naumen | naumen public | naumen public licen[sc]e
ngpl | nethack general | nethack general public licen[sc]e
oclc | oclc research | oclc research public licen[sc]e
vsl | vovida | vovida software licen[sc]e
watcom | watcom public | (sybase )?open watcom public licen[sc]e
wxwindows | wxwindows | wxwindows library licen[sc]e
xnet | net licen | x ?net licen[sc]e
zend | zend licen | zend licen[sc]e
ftl | freetype | freetype (project )?licen[sc]e
fair | fair licen | fair licen[sc]e
miros | miros | miros licen[sc]e
simpl | simple public | simple public licen[sc]e
upl | universal permissive | universal permissive licen[sc]e
eudatagrid | datagrid | eu datagrid software licen[sc]e
openldap | openldap | openldap public licen[sc]e
w3c | w3c | w3c( software)?( and document)?( notice and)? licen[sc]e
unicode | unicode | unicode (inc )?licen[sc]e( agreement)?
icu | icu licen | icu licen[sc]e
intel | intel open | intel open source licen[sc]e
nosa | nasa open | nasa open source agreement
hippocratic | hippocratic | hippocratic licen[sc]e
anti-996 | anti 996 | anti 996 licen[sc]e
parity | parity public | parity public licen[sc]e
prosperity | prosperity public | prosperity public licen[sc]e
blue-oak | blue oak | blue oak model licen[sc]e
cern-ohl | cern open | cern open hardware licen[sc]e
tapr-ohl | tapr open | tapr open hardware licen[sc]e
solderpad | solderpad | solderpad (hardware )?licen[sc]e
cdla | community data | community data licen[sc]e agreement
ogl-uk | open government | open government licen[sc]e
etalab | etalab | etalab (open )?licen[sc]e
dl-de | data licen | data licen[sc]e germany
polyform-noncommercial | polyform non | polyform non ?commercial licen[sc]e
polyform-small-business | polyform small | polyform small business licen[sc]e
polyform-shield | polyform shield | polyform shield licen[sc]e
polyform-perimeter | polyform perimeter | polyform perimeter licen[sc]e
polyform-strict | polyform strict | polyform strict licen[sc]e
commons-clause | commons clause | commons clause licen[sc]e condition
free-art | free art | free art licen[sc]e
beerware | beer ware | beer ware licen[sc]e
wtfpl | want to public | do what the fuck you want to public licen[sc]e
confluent | confluent community | confluent community licen[sc]e
timescale | timescale licen | timescale licen[sc]e
llama | llama | llama( [0-9]+)*( community)? licen[sc]e( agreement)?
openrail | openrail | (creative ml |bigcode )?openrail( m)?( licen[sc]e)?
rail | bigscience | bigscience (open )?rail licen[sc]e
""".strip().splitlines()

#: Sentences that only one licence, or one family of them, has.
SENTENCES = """
mit | permission is hereby | permission is hereby granted free of charge to any person obtaining a copy
isc | permission to use | permission to use copy modify and( or)? distribute this software for any purpose
bsd | redistribution and use | redistribution and use in source and binary forms
zlib | as is without | provided as is without any express or implied warranty in no event will the authors
unlicense | unencumbered | free and unencumbered software released into the public domain
apache | except in compliance | you may not use this file except in compliance with the licen[sc]e
gpl | terms of the gnu | redistribute it and or modify it under the terms of the gnu
mpl | source code form | this source code form is subject to the terms of the mozilla
bsl-1.0 | boost | distributed under the boost software licen[sc]e
mit | deal in the software | to deal in the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense
mit | permission notice shall | the above copyright notice and this permission notice shall be included in all copies or substantial portions of the software
mit | merchantability | the software is provided as is without warranty of any kind express or implied including but not limited to the warranties of merchantability fitness for a particular purpose and non ?infringement
ncsa | deal with the software | to deal with the software without restriction including without limitation the rights to use copy modify merge publish distribute sublicense
x11 | x consortium | the name of the x consortium shall not be used in advertising or otherwise to promote the sale use or other dealings in this software
isc | permission notice appear | provided that the above copyright notice and this permission notice appear in all copies
isc | author disclaims | the author disclaims all warranties with regard to this software
hpnd | without fee is hereby | permission to use copy modify and distribute this software and its documentation for any purpose and without fee is hereby granted
hpnd | distribute and sell | permission to use copy modify distribute and sell this software and its documentation for any purpose is hereby granted without fee
postgresql | written agreement is | permission to use copy modify and distribute this software and its documentation for any purpose without fee and without a written agreement is hereby granted
bsd | redistributions of source | redistributions of source code must retain the above copyright notice
bsd | redistributions in binary | redistributions in binary form must reproduce the above copyright notice
bsd | holders and contributors as is | this software is provided by the copyright holders and contributors as is and any express or implied warranties
bsd-3-clause | endorse or promote | neither the name of ([^ ]+ ){1,12}?nor the names of (its|any) contributors may be used to endorse or promote products derived from this software
bsd-4-clause | advertising materials | all advertising materials mentioning features or use of this software must display the following acknowledge?ment
bsd-3-clause-clear | patent rights are granted | no express or implied licenses to any party s patent rights are granted by this license
apache-2.0 | on an as is basis | software distributed under the license is distributed on an as is basis
apache-2.0 | specific language governing | see the license for the specific language governing permissions and limitations under the license
apache-2.0 | licensed to the apache | licensed to the apache software foundation asf under one or more contributor license agreements
apache-2.0 | each contributor hereby | subject to the terms and conditions of this license each contributor hereby grants to you a perpetual worldwide non exclusive no charge royalty free irrevocable
apache-1.1 | by the apache software | this product includes software developed by the apache software foundation
apache-1.1 | may not be called apache | products derived from this software may not be called apache
gpl | this program is free | this program is free software you can redistribute it and or modify it
gpl | in the hope that | this program is distributed in the hope that it will be useful but without any warranty
gpl | received a copy of the gnu general | you should have received a copy of the gnu general public license
gpl-2.0 | gnu general public license as published | gnu general public license as published by the free software foundation (either )?version 2
gpl-3.0 | gnu general public license as published | gnu general public license as published by the free software foundation (either )?version 3
lgpl-2.0 | library general public license as published | gnu library general public license as published by the free software foundation (either )?version 2
lgpl-2.1 | lesser general public license as published | gnu lesser general public license as published by the free software foundation (either )?version 2 1
lgpl-3.0 | lesser general public license as published | gnu lesser general public license as published by the free software foundation (either )?version 3
agpl-3.0 | affero general public license as published | gnu affero general public license as published by the free software foundation (either )?version 3
gpl-2.0 | take away your freedom | the licenses for most software are designed to take away your freedom to share and change it
gpl-3.0 | free copyleft license | the gnu general public license is a free copyleft license for software and other kinds of works
agpl-3.0 | free copyleft license | the gnu affero general public license is a free copyleft license for software and other kinds of works
lgpl | this library is free | this library is free software you can redistribute it and or modify it
gfdl | modify this document | permission is granted to copy distribute and or modify this document under the terms of the gnu free documentation license
gfdl | functional and useful document | the purpose of this license is to make a manual textbook or other functional and useful document free
mpl-2.0 | copy of the mpl | if a copy of the mpl was not distributed with this file you can obtain one at
mpl-2.0 | incompatible with secondary | incompatible with secondary licenses as defined by the mozilla public license
mpl-1.1 | contents of this file | the contents of this file are subject to the mozilla public license version 1 1
epl | accompanying materials | this program and the accompanying materials are made available under the terms of the eclipse public license
epl | accompanying program | the accompanying program is provided under the terms of this eclipse public license
cpl-1.0 | accompanying program | the accompanying program is provided under the terms of this common public license
cddl | contents of this file | the contents of this file are subject to the terms of the common development and distribution license
bsl-1.0 | person or organization | permission is hereby granted free of charge to any person or organization obtaining a copy of the software and accompanying documentation covered by this license
zlib | origin of this software | the origin of this software must not be misrepresented you must not claim that you wrote the original software
zlib | including commercial applications | permission is granted to anyone to use this software for any purpose including commercial applications and to alter it and redistribute it freely
libpng | libpng | this code is released under the libpng license
unlicense | dedicate any and all | the author or authors of this software dedicate any and all copyright interest in the software to the public domain
unlicense | unlicense org | please refer to https? unlicense org
cc0-1.0 | neighboring rights | waived all copyright and related or neighboring rights
cc | creative commons | licen[sc]ed under an? creative commons
cc | exercising the licensed | by exercising the licensed rights defined below you accept and agree to be bound by the terms and conditions of this creative commons
ofl-1.1 | copy of the font | permission is hereby granted free of charge to any person obtaining a copy of the font software
python-2.0 | psf is making | psf is making python available to licensee on an as is basis
python-2.0 | between the python | this license agreement is between the python software foundation psf and the individual or organization
php | may not be called php | products derived from this software may not be called php
openssl | by the openssl project | this product includes software developed by the openssl project
ssleay | eric young | this product includes cryptographic software written by eric young
artistic-2.0 | given free software package | this license establishes the terms under which a given free software package may be copied modified distributed and or redistributed
artistic-1.0-perl | same terms as perl | redistribute it and or modify it under the same terms as perl( 5)?( itself)?
ms-pl | accompanying software | this license governs use of the accompanying software if you use the software you accept this license
ms-eula | microsoft software | microsoft software licen[sc]e terms
apsl | original code | subject to the apple public source license
ijg | independent jpeg | this software is based in part on the work of the independent jpeg group
sspl-1.0 | service source code | make the service source code available via network download to everyone at no charge under the terms of this license
busl-1.1 | non production use | the licensor hereby grants you the right to copy modify create derivative works redistribute and make non production use of the licensed work
commons-clause | right to sell | the grant of rights under the license will not include and the license does not grant to you the right to sell the software
eupl | applies to the work | this european union public licence the eupl applies to the work
cecill-b | cecill b | governed by the cecill b licen[sc]e under french law
cecill-c | cecill c | governed by the cecill c licen[sc]e under french law
lppl | latex project | distributed and or modified under the conditions of the latex project public license
json | good not evil | the software shall be used for good not evil
""".strip().splitlines()

#: Short names. They count only where a licence is being named: "license: X", "released under the X".
SHORT_NAMES = """
mit | mit | mit(?! (de[rmn]|eine[rm]?|diese[rmn]?|allen|ihre[rmn]?) )
mit | expat | expat
x11 | x11 | x11
isc | isc | isc
zlib | zlib | zlib( libpng)?
libpng | libpng | libpng
bsd | bsd | bsd
bsd | berkeley | berkeley software distribution
apache | apache | apache
apache-2.0 | asl | asl 2( 0)?
mpl | mpl | mpl
mpl | mozilla | mozilla
epl | epl | epl
epl | eclipse | eclipse
edl-1.0 | edl | edl( 1 0)?
cddl | cddl | cddl
cpl-1.0 | cpl | cpl( 1 0)?
ipl | ipl | ipl( 1 0)?
eupl | eupl | eupl
osl | osl | osl( [23] [01])?
afl | afl | afl( [23] [01])?
artistic | artistic | artistic
artistic-1.0-perl | perl | perl( 5)?
bsl-1.0 | boost | boost
bsl-1.0 | bsl | bsl 1 0
busl | busl | busl
busl-1.1 | bsl | bsl 1 1
sspl-1.0 | sspl | sspl
elastic | elastic | elastic
ofl | ofl | (sil )?ofl
python | psf | psf(l)?
python | python | python
php | php | php
ruby | ruby | ruby
zpl | zpl | zpl
lppl | lppl | lppl
cecill | cecill | cecill
curl | curl | curl
openssl | openssl | openssl
openldap | openldap | openldap
postgresql | postgresql | postgresql
ncsa | ncsa | ncsa
unlicense | unlicense | (the )?unlicense
wtfpl | wtfpl | wtfpl
beerware | beerware | beerware
vim | vim | vim
ms-pl | ms pl | ms pl
ms-rl | ms rl | ms rl
apsl | apsl | apsl
ijg | ijg | ijg
json | json | json
hpnd | hpnd | hpnd
qpl | qpl | qpl
upl | upl | upl
ecl | ecl | ecl
cpal | cpal | cpal
gfdl | fdl | (gnu )?g?fdl
gpl | gpl | (gnu )?gpl
lgpl | lgpl | (gnu )?lgpl
agpl | agpl | (gnu )?agpl
odbl | odbl | odbl
pddl | pddl | pddl
public-domain | public domain | public domain
cc | creative commons | creative commons
""".strip().splitlines()

#: Notices that name no licence: they give way to any other finding.
GENERAL = """
public-domain | public domain | (dedicated to|released into|placed in|in) the public domain
proprietary | all rights reserved | all rights reserved
proprietary | proprietary | proprietary and confidential
unnamed | licensed under | licensed under (the )?(terms of )?(an? )?(?!the )[^ ]+( [^ ]+){0,3}? licen[sc]e
unnamed | license agreement | (end user )?licen[sc]e agreement
""".strip().splitlines()

#: Creative Commons licences: each combination of terms, by letters or in words, with or without a version.
CC_TERMS = {"": "", "-nc": "noncommercial", "-nd": "noderivatives", "-sa": "sharealike", "-nc-sa": "noncommercial sharealike", "-nc-nd": "noncommercial noderivatives"}
CC_VERSIONS = ("1.0", "2.0", "2.5", "3.0", "4.0")

VERSION_WORDS = r"(?:licen[sc]e )?(?:the )?(?:version |v ?)?"
NAMING_WORDS = r"(?:licen[sc]ed?(?: is| type| name| id)?|(?:licen[sc]ed|released|distributed|available|published) under)(?: the terms of)?(?: an?| the)? "


def parsed(lines: list[str], priority: int) -> list[Rule]:
    return [Rule(priority, *(part.strip() for part in line.split(" | "))) for line in lines]


def creative_commons() -> list[Rule]:
    rules = []
    for terms, words in CC_TERMS.items():
        letters = f"by{terms}".replace("-", " ")
        spoken = " ".join(["attribution", *words.split()]).replace("noncommercial", "non ?commercial").replace("noderivatives", "no ?deriv(?:ative)?s?(?: works)?").replace("sharealike", "share ?alike")
        for version in ("", *CC_VERSIONS):
            label = f"cc-by{terms}" + f"-{version}" * bool(version)
            number = f" {VERSION_WORDS}{version.replace('.', ' ')}" if version else ""
            rules.append(Rule(1 if version else 2, label, f"cc {letters}", f"cc {letters}{number}"))
            rules.append(Rule(1 if version else 2, label, "creative commons", f"creative commons {spoken}{number}"))
    return rules


def all_rules() -> list[Rule]:
    """Every rule, the most telling first; ``priority`` 0 is the best.

    Machine-readable tags are derived from the labels of the other rules.
    """
    short = [r._replace(keyword=f" {r.keyword}", regex=f"{NAMING_WORDS}{r.regex}(?: licen[sc]e)?") for r in parsed(SHORT_NAMES, 2)]
    rules = parsed(VERSIONED, 1) + parsed(NAMED + SENTENCES, 2) + short + creative_commons() + parsed(GENERAL, 3)
    labels = sorted({r.label for r in rules if r.priority < 3})
    tags = [Rule(0, label, "spdx license identifier", "spdx license identifier " + label.replace("-", " ").replace(".", " ") + "(?: only| or later)?") for label in labels]
    number = lambda regex: regex.replace("V", VERSION_WORDS)
    return sorted(Rule(r.priority, r.label, r.keyword, f"(?<= )(?:{number(r.regex)})(?= )") for r in tags + rules)
