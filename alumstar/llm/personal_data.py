"""Personal data found by anchor expansion.

One Aho-Corasick pass over a text finds anchors: at-signs, plus-signs, digits, URL schemes and
cue words such as "account" or "token". From each anchor a small local parser grows the span
to its boundaries and validates it. Nothing but the surroundings of anchors is looked at
twice, so cost follows the length of the text.

Kinds: email, ip (four parts up to 255), card (13 to 19 digits, Luhn), phone (+ and 9 to 15
digits), then account (a number after a cue word), login (a URL with a user name and
password), secret (a value assigned to a token, key or password), inner_card (a card number
beside other numbers, as an expiry date or an order number, so that the whole run of digits is
no card) and iban (a bank account number whose check digits agree). Offsets are code points, end exclusive.

Null or empty text has no spans. Repeated rows are treated alike; an empty table gives an
empty result. Columns of the input named like an added one are replaced.
"""

from __future__ import annotations

import re
from functools import cache

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BASE_KINDS = ("email", "ip", "card", "phone")
KINDS = (*BASE_KINDS, "account", "login", "secret", "inner_card", "iban")
ACCOUNT_CUES = ("account", "iban", "passport", "ssn", "konto", "compte", "cuenta")
SECRET_CUES = ("token", "api_key", "apikey", "password", "secret", "bearer")

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
_DIGITS = re.compile(r"[0-9]+")
_IP = re.compile(r"([0-9]+)\.([0-9]+)\.([0-9]+)\.([0-9]+)")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")
#: Groups of capitals and digits; each holds a digit, but for the bank's letters in an IBAN.
_ACCOUNT = re.compile(r"(?:[ ]?(?:no\.?|nr\.?|number|#))?[ ]?[:#]?[ ]?((?:[A-Z]{2}[0-9]{2} [A-Z]{4} )?"
                      r"(?=[A-Z]*+[0-9])[0-9A-Z]++(?:[ -](?=[A-Z]*+[0-9])[0-9A-Z]++)*)(?![A-Za-z])")
_LOGIN = re.compile(r"[^\s/:@]+:[^\s/@]+@[^\s/\"'<>]+")
#: After a cue and the rest of its name: a quoted value up to its quote, or all up to a blank.
_SECRET = re.compile(r"(?:[A-Za-z0-9_-]*[\"']?[ ]?[:=][ ]?|(?<=[Bb]earer) |(?<=BEARER) )(?:\"([^\"\n]{6,})\"|'([^'\n]{6,})'|[\"']?([^\s\"'<>]{7,}[^\s\"'<>.,;:!?)]))")
_IBAN = re.compile(r"[A-Z]{2}[0-9]{2}(?: ?[0-9A-Z]{4}){2,7}(?: ?[0-9A-Z]{1,3})?(?![0-9A-Za-z])")
_SPLIT = re.compile(r"[ -]")
#: Fewest digits of a card number's groups, but for the last.
_CARD_GROUP = 4
_KIND_ORDER = {kind: k for k, kind in enumerate(KINDS)}


def luhn(digits: str) -> bool:
    """Check digit rule of payment cards."""
    total = 0
    for k, digit in enumerate(reversed(digits)):
        value = int(digit) * (1 + k % 2)
        total += value - 9 if value > 9 else value
    return total % 10 == 0


def _is_iban(number: str) -> bool:
    """Check digits of an international bank account number: it leaves 1 when divided by 97."""
    number = number.replace(" ", "")
    return len(number) >= 15 and int("".join(str(int(c, 36)) for c in number[4:] + number[:4])) % 97 == 1


def _inner_cards(run: str, start: int) -> list[tuple[str, int, int]]:
    """Card numbers made of neighbouring groups of a run of digits that begins at ``start``.

    They may overlap; all are given, so that a chance match never hides a card.
    """
    groups, found = list(_DIGITS.finditer(run)), []
    for k, first in enumerate(groups):
        digits = ""
        for group in groups[k:k + 5]:  # 19 digits in fours
            digits += group[0]
            if len(digits) > 19:
                break
            if len(digits) >= 13 and luhn(digits):
                found.append(("inner_card", start + first.start(), start + group.end()))
            if len(group[0]) < _CARD_GROUP:
                break
    return found


@cache
def _anchors() -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    for digit in "0123456789":
        automaton.add_word(digit, "digit")
    automaton.add_word("@", "at")
    automaton.add_word("+", "plus")
    automaton.add_word("://", "scheme")
    for cues, kind in ((ACCOUNT_CUES, "account"), (SECRET_CUES, "secret")):
        for cue in cues:
            for form in (cue, cue.upper(), cue.capitalize()):
                automaton.add_word(form, kind)
    automaton.make_automaton()
    return automaton


def find_spans(text: str) -> list[tuple[str, int, int]]:
    """All (kind, start, end), by kind in the order of ``KINDS``, then start."""
    spans = []
    done = dict.fromkeys(("email", "ip", "card", "phone"), 0)  # where each kind may start again
    for at, anchor in _anchors().iter(text):
        if anchor == "digit":
            if at > 1 and text[at - 1].isupper() and text[at - 2].isupper() and not text[at - 3:at - 2].isalnum():
                if (number := _IBAN.match(text, at - 2)) and _is_iban(number[0]):
                    spans.append(("iban", at - 2, number.end()))
            if at >= done["card"]:
                run = _CARD.match(text, at)
                done["card"] = run.end() if run else at + 1
                if run and run.end() - at >= 13:
                    digits = _SPLIT.sub("", run[0])
                    if 13 <= len(digits) <= 19 and luhn(digits):
                        spans.append(("card", at, run.end()))
                    else:
                        spans += _inner_cards(run[0], at)
            if at >= done["ip"]:
                address = _IP.match(text, at)
                done["ip"] = (address or _DIGITS.match(text, at)).end()
                if address and all(len(part.lstrip("0")) <= 3 and int(part[-3:]) <= 255 for part in address.groups()):
                    spans.append(("ip", at, address.end()))
        elif anchor == "at":
            start = at
            while start > done["email"] and text[start - 1] in _LOCAL:
                start -= 1
            if start < at and (domain := _DOMAIN.match(text, at + 1)):
                spans.append(("email", start, domain.end()))
                done["email"] = domain.end()
        elif anchor == "plus":
            if at >= done["phone"] and (number := _PHONE.match(text, at)):
                done["phone"] = number.end()
                if 9 <= sum(c.isdigit() for c in number[0]) <= 15:
                    spans.append(("phone", at, number.end()))
        elif anchor == "scheme":
            if login := _LOGIN.match(text, at + 1):
                spans.append(("login", at + 1, login.end()))
        elif value := (_ACCOUNT if anchor == "account" else _SECRET).match(text, at + 1):
            group = value.lastindex
            if len(value[group]) >= 6 and any(c.isdigit() for c in value[group]):
                spans.append((anchor, value.start(group), value.end(group)))
    return sorted(spans, key=lambda s: (_KIND_ORDER[s[0]], s[1]))


def redact(text: str) -> str:
    """The text with every span replaced by its kind in brackets; overlapping spans become one."""
    parts, done = [], 0
    for kind, start, end in sorted(find_spans(text), key=lambda s: (s[1], -s[2])):
        if start >= done:
            parts += [text[done:start], f"[{kind.upper()}]"]
        done = max(done, end)
    return "".join([*parts, text[done:]])


def add_spans(docs: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Add ``spans``: array<struct<kind, start, end>> of the personal data in ``text``."""
    found = pa.list_(pa.struct([("kind", pa.string()), ("start", pa.int64()), ("end", pa.int64())]))

    def find(texts: pa.Array) -> pa.Array:
        return pa.array([[dict(zip(("kind", "start", "end"), s, strict=True)) for s in find_spans(t.as_py() or "")] for t in texts], found)

    udf = F.arrow_udf(find, "array<struct<kind:string,start:bigint,end:bigint>>")
    return docs.withColumn(spans, udf(F.col(text).cast("string")))


def redact_documents(docs: DataFrame, text: str = "text") -> DataFrame:
    """Replace personal data in ``text``; null stays null."""
    udf = F.arrow_udf(lambda texts: pa.array([None if (t := x.as_py()) is None else redact(t) for x in texts], pa.string()), "string")
    return docs.withColumn(text, udf(F.col(text).cast("string")))


def document_personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data of every document: counts, offsets and a digest of the four common kinds."""
    found = add_spans(spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text"))
    line = lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))
    common = F.filter("spans", lambda s: s["kind"].isin(*BASE_KINDS))
    kinds = F.transform("spans", lambda s: s["kind"])
    others = {f"n_{kind}": F.size(F.array_remove(kinds, kind)) for kind in BASE_KINDS}
    return found.select("doc_id", *[(F.size("spans") - rest).cast("bigint").alias(name) for name, rest in others.items()],
                        F.sha2(F.array_join(F.transform(common, line), ","), 256).alias("base_sha256"),
                        F.array_join(F.transform("spans", line), ",").alias("spans"))
