"""Personal data in texts: patterns propose spans, checks confirm them, nearby
words adjust their score. All of it is column expressions.

Patterns use possessive repeats and start only at the first character of a run,
so matching takes time in proportion to the text even where nothing matches.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from clickweave.llm.common import columns_but, named

# Characters before a span in which a context word counts.
REACH = 40
# Spans are summed in groups of this many, so that texts with very many stay cheap.
GROUP = 128


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``score`` is a confirmed span's score without context; words in ``context``
    before it add 0.3 and words in ``against`` take 0.3 off. A span counts when its
    score reaches ``least``.
    """

    name: str
    pattern: str
    confirms: Callable[[Column], Column]
    score: float
    context: str
    against: str = "order|invoice|version|isbn|serial"
    least: float = 0.0


def digits(value: Column) -> Column:
    return F.regexp_replace(value, "[^0-9]", "")


def passes_luhn(number: Column) -> Column:
    """Whether a string of digits has a valid Luhn check digit."""
    backwards = F.reverse(number)

    def add(total: Column, i: Column) -> Column:
        digit = F.substr(backwards, i, F.lit(1)).cast("int")
        twice = digit * 2
        return total + F.when(i % 2 == 1, digit).when(twice > 9, twice - 9).otherwise(twice)

    return F.aggregate(F.sequence(F.lit(1), F.length(number)), F.lit(0), add) % 10 == 0


def passes_mod97(account: Column) -> Column:
    """Whether an international account number has valid check digits (ISO 7064)."""
    moved = F.concat(F.substr(account, F.lit(5)), F.substr(account, F.lit(1), F.lit(4)))

    def step(rest: Column, i: Column) -> Column:
        code = F.ascii(F.substr(moved, i, F.lit(1)))
        return F.when(code < 65, rest * 10 + code - 48).otherwise(rest * 100 + code - 55) % 97

    return F.aggregate(F.sequence(F.lit(1), F.length(moved)), F.lit(0), step) == 1


def _any(_: Column) -> Column:
    return F.lit(True)


def _is_card(value: Column) -> Column:
    number = digits(value)
    return F.when(F.length(number).between(14, 19), passes_luhn(number)).otherwise(False)


def _is_account(value: Column) -> Column:
    account = F.replace(value, F.lit(" "), F.lit(""))
    return F.when(F.length(account).between(15, 34), passes_mod97(account)).otherwise(False)


# How long account numbers are, by the countries that issue them.
ACCOUNT_LENGTHS = {
    15: "NO", 16: "BE", 18: "DK FI FK FO GL NL SD", 19: "MK SI", 20: "AT BA EE KZ LT LU MN XK", 21: "CH HR LI LV",
    22: "BG BH CR DE GB GE IE ME RS VA", 23: "AE GI IL IQ OM SO TL", 24: "AD CZ ES MD PK RO SA SE SK TN VG",
    25: "AO CV GW LY MZ PT ST", 26: "DZ IR IS TR", 27: "BI CF CG CM DJ FR GA GQ GR IT KM MC MG MR SM TD",
    28: "AL AZ BF BJ BY CI CY DO GT HN HU LB MA ML NE NI PL SN SV TG", 29: "BR EG PS QA UA", 30: "JO KW MU YE",
    31: "MT SC", 32: "LC", 33: "RU",
}


def account_pattern() -> str:
    """Account numbers in groups of four or in one piece, each as long as its country
    has them, so that a word or number that follows is not taken in. Codes of other
    countries take as many groups as there are before the next such number."""
    def groups(length: int) -> str:
        whole, rest = divmod(length - 4, 4)
        return f"(?: ?[A-Z0-9]{{4}}){{{whole}}}" + f" ?[A-Z0-9]{{{rest}}}" * (rest > 0)

    known = [f"(?:{codes.replace(' ', '|')})[0-9]{{2}}{groups(length)}" for length, codes in ACCOUNT_LENGTHS.items()]
    listed = "|".join(ACCOUNT_LENGTHS.values()).replace(" ", "|")
    other = (f"(?!{listed})[A-Z]{{2}}[0-9]{{2}}(?:(?! (?:{listed})[0-9]{{2}}) ?[A-Z0-9]{{4}}){{2,7}}"
             "(?: ?[A-Z0-9]{1,3})?")
    return f"(?<![A-Za-z0-9])(?=[A-Z]{{2}}[0-9]{{2}})(?:{'|'.join([*known, other])})(?![A-Za-z0-9])"


LOCAL_PART = "[A-Za-z0-9._%+-]"
OCTET = "0*(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]{1,2})"

# The first four are found whatever the context; the others need check digits or
# a context word, since their shapes are common in ordinary text.
KINDS = (
    Kind("email", rf"(?:\G|(?<!{LOCAL_PART})){LOCAL_PART}++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
         _any, 0.9, "mail|contact|write"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
         lambda v: v.rlike(rf"^{OCTET}(?:\.{OCTET}){{3}}$"), 0.6, "ip|address|host|server"),
    Kind("card", r"[0-9](?:[ -]?[0-9])++", _is_card, 0.7, "card|visa|credit|payment"),
    Kind("phone", r"\+[0-9][ ().0-9-]+[0-9]",
         lambda v: F.length(digits(v)).between(10, 15), 0.7, "phone|tel|call|mobile|fax"),
    Kind("iban", account_pattern(), _is_account, 0.8, "iban|account|bank", least=0.5),
    Kind("local_phone", r"(?<![0-9+(.-])(?<!\+[0-9]{1,3} )\(?[0-9]{2,4}\)?[ .-][0-9]{3,4}[ .-][0-9]{3,4}(?![0-9])",
         lambda v: F.length(digits(v)).between(9, 12), 0.3, "phone|tel|call|mobile|fax", least=0.5),
)
ALWAYS = tuple(k.name for k in KINDS[:4])


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often it is used."""
    return F.element_at(F.transform(F.array(value), use), 1)


def _total(lengths: Column) -> Column:
    return F.aggregate(lengths, F.lit(0), lambda a, x: a + x)


def _spans(text: Column, rank: int, kind: Kind) -> Column:
    """The kind's confirmed spans: start, rank, kind, end (exclusive) and score, in characters."""
    def locate(found: Column) -> Column:
        matches, gaps = found["matches"], found["gaps"]
        steps = F.transform(matches, lambda m, i: F.length(m) + F.length(F.get(gaps, i)))
        return _let(steps, lambda steps: _let(
            F.transform(F.sequence(F.lit(0), F.floor(F.size(steps) / GROUP).cast("int")),
                        lambda g: _total(F.slice(steps, g * GROUP + 1, GROUP))),
            lambda groups: F.transform(matches, lambda m, i: _let(
                _total(F.slice(groups, 1, F.floor(i / GROUP).cast("int")))
                + _total(F.slice(steps, i - i % GROUP + 1, i % GROUP + 1)),
                lambda end: F.struct((end - F.length(m)).alias("start"), F.lit(rank).alias("rank"),
                                     F.lit(kind.name).alias("kind"), end.alias("end"),
                                     m.alias("value"))))))

    def score(span: Column) -> Column:
        reach = F.least(span["start"], F.lit(REACH))
        before = F.lower(F.substr(text, span["start"] - reach + 1, reach))

        def near(words: str) -> Column:
            return F.when(before.rlike(rf"\b(?:{words})"), 0.3).otherwise(0.0)

        return F.struct(span["start"].alias("start"), span["rank"].alias("rank"), span["kind"].alias("kind"),
                        span["end"].alias("end"),
                        F.round(F.lit(kind.score) + near(kind.context) - near(kind.against), 2).alias("score"))

    found = F.struct(F.regexp_extract_all(text, F.lit(kind.pattern), F.lit(0)).alias("matches"),
                     F.split(text, kind.pattern, -1).alias("gaps"))
    confirmed = F.filter(_let(found, locate), lambda s: kind.confirms(s["value"]))
    scored = F.filter(F.transform(confirmed, score), lambda s: s["score"] >= kind.least)
    return F.when(text.rlike(kind.pattern), scored)


def find_personal_data(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with ``spans``: an array of ``start``, ``rank``, ``kind``, ``end``,
    ``score`` by start and kind, in characters of the whole text, ends exclusive.

    Spans of one kind never overlap; a match that fails its check is dropped.
    Null and empty texts have no spans. An input column ``spans`` is replaced.
    No shuffle, and no row depends on another.
    """
    text = F.coalesce(named(text_col), F.lit(""))
    found = F.filter(F.array(*[_spans(text, i, k) for i, k in enumerate(KINDS)]), lambda s: s.isNotNull())
    return docs.select(*map(named, columns_but(docs, "spans")), F.array_sort(F.flatten(found)).alias("spans"))


def written_spans(spans: Column) -> Column:
    """Spans as ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def _count(kind: str) -> Column:
    return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long")


def summarise_spans(found: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """Per document: how many spans of each always-reported kind it has, a digest
    of where they are, and all spans as text."""
    always = F.filter("spans", lambda s: s["kind"].isin(*ALWAYS))
    counts = [_count(kind).alias(f"n_{kind}") for kind in ALWAYS]
    return found.select(named(id_col), *counts, F.sha2(F.encode(written_spans(always), "UTF-8"), 256).alias("base_sha256"),
                        written_spans(F.col("spans")).alias("spans"))
