"""Personal data in text: fixed patterns, and numbers that a trained model recognises.

E-mail addresses, IP addresses, payment cards and international phone numbers
have patterns of their own. Other personal numbers look like any number and
are told apart by their form and the words before them: a semi-Markov
conditional random field (``span_model``) decides where such a number begins
and ends and what it is. It is trained here, on sentences that are generated
from made-up values.
"""

from __future__ import annotations

import random
import re
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, IntegerType, StringType, StructType

from baobab.llm.span_model import MAX_TOKENS, Lattice, Segment, SpanModel, train

BASE_KINDS = ("email", "ip", "card", "phone")
MODEL_KINDS = ("local_phone", "iban", "national_id", "birth_date")
#: Kinds in the order in which findings with the same start are listed.
KINDS = BASE_KINDS + MODEL_KINDS

LOCAL_PART = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}")
CARD = re.compile(r"(?<![0-9])[0-9](?:[ -]?[0-9])++")
PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

Span = tuple[str, int, int]


def digits(text: str) -> str:
    return "".join(c for c in text if "0" <= c <= "9")


def luhn(number: str) -> bool:
    doubled = (sum(divmod(2 * int(c), 10)) for c in number[-2::-2])
    return (sum(map(int, number[::-2])) + sum(doubled)) % 10 == 0


def email_spans(text: str) -> Iterator[Span]:
    """Each ``@`` with a domain behind it, back to where its local part or the last match begins."""
    done = 0
    for m in DOMAIN.finditer(text):
        start = m.start()
        while start > done and text[start - 1] in LOCAL_PART:
            start -= 1
        if start < m.start():
            done = m.end()
            yield "email", start, done


def pattern_spans(text: str) -> list[Span]:
    """Findings of the fixed patterns; matches that fail their check are dropped."""
    found = list(email_spans(text)) if "@" in text else []
    found += [("ip", *m.span()) for m in IP.finditer(text) if all(len(p.lstrip("0")) <= 3 and int(p[-4:]) <= 255 for p in m[0].split("."))]
    found += [("card", *m.span()) for m in CARD.finditer(text) if 12 <= len(d := digits(m[0])) <= 19 and luhn(d)]
    found += [("phone", *m.span()) for m in PHONE.finditer(text) if 9 <= len(digits(m[0])) <= 15]
    return found


# -- numbers recognised by the model ---------------------------------------

#: Groups of digits and capitals with separators between them: where a personal number can be. A group that goes on in lower case is a word.
RUN = re.compile(r"(?<![A-Za-z0-9])(?:[A-Z]{2}(?=[0-9]{2}))?\(?[0-9][A-Z0-9]*+(?![a-z])(?:[ ()./-]{1,2}+[A-Z0-9]++(?![a-z]))*+")
TOKEN = re.compile(r"[A-Z]+|[0-9]+|[^A-Z0-9]")
WORD = re.compile(r"[^\W\d_]+")
CONTEXT_CHARS = 40


def checked_iban(text: str) -> bool:
    text = text.replace(" ", "")
    return bool(re.fullmatch(r"[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", text)) and int("".join(str(int(c, 36)) for c in text[4:] + text[:4])) % 97 == 1


def calendar_day(groups: list[str]) -> bool:
    """Whether three groups of digits are a year and, on either side, a month and a day."""
    if [len(g) for g in groups] not in ([4, 2, 2], [2, 2, 4]) or not "".join(groups).isdecimal():
        return False
    year, *rest = map(int, groups if len(groups[0]) == 4 else groups[::-1])
    return 1900 <= year <= 2100 and 1 <= min(rest) <= 12 and max(rest) <= 31


def lattice_of(run: str, context: str) -> tuple[list[re.Match], Lattice]:
    """Tokens of ``run`` and, for each span that may be an entity, its features."""
    tokens = list(TOKEN.finditer(run))
    words = [w.lower() for w in WORD.findall(context)[-3:]]
    lattice: Lattice = {}
    for i, first in enumerate(tokens):
        if not (first[0].isalnum() or first[0] == "("):
            continue
        for j in range(i + 1, min(i + MAX_TOKENS, len(tokens)) + 1):
            if not tokens[j - 1][0].isalnum():
                continue
            span = run[first.start() : tokens[j - 1].end()]
            if len(digits(span)) < 6:
                continue
            groups = re.findall(r"[A-Z0-9]+", span)
            features = ["any", f"digits {len(digits(span))}", "form " + re.sub("[0-9]", "9", re.sub("[A-Z]", "A", span))[:24], f"groups {len(groups)}"]
            features += [f"word {w}" for w in words]
            features += ["cut before"] * (i > 0) + ["cut behind"] * (j < len(tokens))
            features += ["checked iban"] * checked_iban(span) + ["day"] * calendar_day(groups) + ["starts with 0"] * span.lstrip("(").startswith("0")
            lattice[i, j] = features
    return tokens, lattice


def model_spans(text: str, model: SpanModel, taken: list[Span]) -> Iterator[Span]:
    """What the model finds in runs of digits, in the text between the findings of the fixed patterns."""
    at = 0
    for start, end in [*sorted((a, b) for _, a, b in taken), (len(text), len(text))]:
        for m in RUN.finditer(text, at, max(at, start)):
            if len(digits(m[0])) < 6:
                continue
            tokens, lattice = lattice_of(m[0], text[max(0, m.start() - CONTEXT_CHARS) : m.start()])
            for i, j, kind in model.best(len(tokens), lattice):
                yield kind, m.start() + tokens[i].start(), m.start() + tokens[j - 1].end()
        at = max(at, end)


#: Words that introduce each kind of number, in English, French, German and Spanish.
CUES = {
    "local_phone": ("phone", "call", "tel", "mobile", "téléphone", "appelez", "telefon", "handy", "teléfono", "llame"),
    "iban": ("iban", "account", "compte", "konto", "cuenta"),
    "national_id": ("ssn", "social security number", "passport", "numéro de sécurité sociale", "ausweis", "dni"),
    "birth_date": ("born", "born on", "birth", "né le", "née le", "geboren am", "nacido el"),
    "": ("order", "invoice", "version", "page", "total", "commande", "facture", "rechnung", "pedido", "isbn", "on", "le", "am", "el", "id", "and"),
}
FORMS = {
    "local_phone": ("0# ## ## ## ##", "(###) ###-####", "###-###-####", "0### #######", "0##-########", "0#########"),
    "national_id": ("###-##-####", "### ## ####", "########", "# ## ## ## ### ### ##"),
    "": ("######", "########", "##########", "### ###", "####-####", "###-#-##-######-#", "##.##.####", "# ### ###", "######-##"),
}


def made_up_number(kind: str, rng: random.Random) -> str:
    """An invented value of ``kind``; without a kind, a number that is not personal."""
    fill = lambda form: "".join(str(rng.randrange(10)) if c == "#" else c for c in form)
    if kind == "birth_date" or not kind and rng.random() < 0.4:
        day, month, year = rng.randint(1, 28), rng.randint(1, 12), rng.randint(1930, 2024)
        return rng.choice((f"{day:02}/{month:02}/{year}", f"{day:02}.{month:02}.{year}", f"{year}-{month:02}-{day:02}"))
    if kind == "iban":
        country, account = rng.choice((("DE", 18), ("FR", 23), ("ES", 20)))
        body = fill("#" * account)
        check = 98 - int("".join(str(int(c, 36)) for c in f"{body}{country}00")) % 97
        whole = f"{country}{check:02}{body}"
        return whole if rng.random() < 0.5 else " ".join(whole[i : i + 4] for i in range(0, len(whole), 4))
    return fill(rng.choice(FORMS[kind]))


def made_up_example(rng: random.Random) -> tuple[str, list[Span]]:
    """An invented phrase with one number in it, and that number's span if it is personal."""
    kind = rng.choice((*MODEL_KINDS, "", "", "", ""))
    lead = f"{rng.choice(('the', 'my', 'see', 'la', 'der', 'is', ''))} {rng.choice(CUES[kind])}{rng.choice((' ', ': ', ' is '))}"
    number = made_up_number(kind, rng)
    return f"{lead}{number} {rng.choice(('and', 'thanks', 'oder', '.'))}", [(kind, len(lead), len(lead) + len(number))] * bool(kind)


@lru_cache(maxsize=1)
def trained_model(examples: int = 600, seed: int = 7) -> SpanModel:
    """The model, trained on ``examples`` generated phrases; the same for every call."""
    rng, data = random.Random(seed), []
    while len(data) < examples:
        text, spans = made_up_example(rng)
        for m in RUN.finditer(text):
            tokens, lattice = lattice_of(m[0], text[: m.start()])
            places = {(m.start() + tokens[i].start(), m.start() + tokens[j - 1].end()): (i, j) for i, j in lattice}
            entities: list[Segment] = [(*places[a, b], kind) for kind, a, b in spans if (a, b) in places]
            if lattice and len(entities) == len(spans):
                data.append((len(tokens), lattice, entities))
    return train(MODEL_KINDS, data)


def personal_spans(text: str | None, model: SpanModel) -> list[Span]:
    """All findings (kind, start, end) by start, then kind; offsets count code points."""
    text = text or ""
    found = pattern_spans(text)
    found += model_spans(text, model, found)
    return sorted(found, key=lambda s: (s[1], KINDS.index(s[0]), s[2]))


SPANS_TYPE = ArrayType(StructType().add("kind", StringType()).add("start", IntegerType()).add("end", IntegerType()))


def find_personal_data(docs: DataFrame, id_column: str = "doc_id", text_column: str = "text", model: SpanModel | None = None) -> DataFrame:
    """(id, spans) for every row: the findings of its whole text.

    The fixed patterns come first: the model only judges numbers that they
    leave. Null and empty texts have no findings. Repeated rows and null ids
    come back as they are, other columns are not read, and an empty table
    gives an empty result.
    """
    model = model or trained_model()

    def spans(texts: pd.Series) -> pd.Series:
        return pd.Series([[{"kind": k, "start": a, "end": b} for k, a, b in personal_spans(t, model)] for t in texts], dtype=object)

    return docs.select(F.col(id_column), F.pandas_udf(spans, SPANS_TYPE)(F.col(text_column)).alias("spans"))
