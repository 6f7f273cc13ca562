"""Find and redact personal data in texts.

Regular expressions propose spans, validators confirm them (Luhn for card
numbers, mod-97 for bank accounts, digit counts for phone numbers), and words
just before a span raise the score of the weaker kinds.  Everything is built-in
column functions, so a text never leaves the JVM and no rows are shuffled.

The patterns take each run of characters once: possessive quantifiers and a
look-behind for the start of a run keep the scan linear on texts with very long
runs, without changing what the plain patterns match.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.tables import read_corpus

SPAN = "struct<kind:string,start:int,end:int,score:double>"
CONTEXT_CHARS = 40
LEAST_SCORE = 0.5


@dataclass(frozen=True)
class Kind:
    """One kind of personal data.

    ``needs`` is text that every match holds: texts without it are not searched.
    ``score`` is the score of a confirmed match; ``context`` words shortly before
    the match add 0.4.
    """

    name: str
    pattern: str
    needs: str = ""
    score: float = 1.0
    context: str = ""


#: Always reported when confirmed.
BASE_KINDS = [
    Kind("email", r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++", "@"),
    Kind("ip", r"(?<![0-9])[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++", "."),
    Kind("card", r"[0-9](?:[\x20-]?[0-9])++"),
    Kind("phone", r"\+[0-9][\x20().0-9-]+[0-9]", "+"),
]

#: Reported when their score reaches LEAST_SCORE.
MORE_KINDS = [
    Kind("iban", r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
         score=0.9),
    Kind("national_id", r"(?<![A-Za-z0-9-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![A-Za-z0-9-])", "-", score=0.4,
         context=r"(?i)\b(ssn|social security|tax id|national id|id number)\b"),
]


def digits_of(match: Column) -> Column:
    return F.regexp_replace(match, "[^0-9]", "")


def passes_luhn(digits: Column) -> Column:
    """Every second digit from the right doubled, digit sums added: a multiple of ten."""
    doubled = F.array(*[F.lit(d) for d in (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)])

    def add(total: Column, at: Column) -> Column:
        digit = F.substr(digits, F.length(digits) - at, F.lit(1)).cast("int")
        return total + F.when(at % 2 == 1, F.get(doubled, digit)).otherwise(digit)

    return F.aggregate(F.sequence(F.lit(0), F.length(digits) - 1), F.lit(0), add) % 10 == 0


def passes_mod_97(account: Column) -> Column:
    """Country and check digits moved to the end, letters as 10 to 35: remainder 1."""
    plain = F.replace(account, F.lit(" "), F.lit(""))
    moved = F.concat(F.substr(plain, F.lit(5), F.length(plain)), F.substr(plain, F.lit(1), F.lit(4)))

    def add(rest: Column, char: Column) -> Column:
        letter = F.ascii(char) >= 65
        return F.when(letter, rest * 100 + F.ascii(char) - 55).otherwise(rest * 10 + F.ascii(char) - 48) % 97

    return F.aggregate(F.split(moved, ""), F.lit(0), lambda rest, c: F.when(c == "", rest).otherwise(add(rest, c))) == 1


def is_confirmed(kind: str, match: Column) -> Column:
    if kind == "ip":
        return F.forall(F.split(match, r"\."), lambda part: F.coalesce(part.try_cast("long"), F.lit(256)) <= 255)
    if kind == "card":
        digits = digits_of(match)
        return F.when(F.length(digits).between(16, 19), passes_luhn(digits)).otherwise(False)
    if kind == "phone":
        return F.length(digits_of(match)).between(8, 15)
    if kind == "iban":
        return passes_mod_97(match)
    return F.lit(True)


def spans_of(kind: Kind, text: Column, matches: Column) -> Column:
    """Confirmed spans of the kind; ``matches`` are the pattern's matches in order.

    The text between the matches gives their places: a match starts after all
    gaps and matches before it.  Offsets count code points, the end is exclusive.
    """
    gaps = F.split(text, kind.pattern, -1)
    start = F.struct(F.lit(0).alias("at"), F.array().cast(f"array<{SPAN}>").alias("spans"))

    def step(acc: Column, pair: Column) -> Column:
        begin = acc["at"] + F.length(pair["gap"])
        end = begin + F.length(pair["match"])
        score = F.lit(kind.score)
        if kind.context:
            before = F.greatest(begin - CONTEXT_CHARS, F.lit(0))
            near = F.substr(text, before + 1, begin - before).rlike(kind.context)
            score = score + F.when(near, 0.4).otherwise(0.0)
        span = F.struct(F.lit(kind.name).alias("kind"), begin.alias("start"), end.alias("end"), score.alias("score"))
        keep = is_confirmed(kind.name, pair["match"]) & (score >= LEAST_SCORE)
        return F.struct(end.alias("at"), F.when(keep, F.array_append(acc["spans"], span.cast(SPAN)))
                        .otherwise(acc["spans"]).alias("spans"))

    pairs = F.arrays_zip(F.slice(gaps, 1, F.size(matches)).alias("gap"), matches.alias("match"))
    found = F.aggregate(pairs, start, step)["spans"]
    return F.when(F.size(matches) > 0, found).otherwise(F.array().cast(f"array<{SPAN}>"))


def find_spans(docs: DataFrame, text_col: str = "text", kinds=tuple(BASE_KINDS + MORE_KINDS)) -> DataFrame:
    """``docs`` with one array of spans per kind, named ``_<kind>``; NULL text has none."""
    text = F.coalesce(F.col(text_col), F.lit(""))
    matches = {
        f"_{k.name}": F.when(F.contains(text, F.lit(k.needs)), F.regexp_extract_all(text, F.lit(k.pattern), F.lit(0)))
        .otherwise(F.array().cast("array<string>")) for k in kinds
    }
    found = docs.withColumns(matches)
    return found.withColumns({f"_{k.name}": spans_of(k, text, F.col(f"_{k.name}")) for k in kinds})


def digest(spans: Column) -> Column:
    """``kind:start:end`` of every span, comma-joined."""
    return F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])))


def report_spans(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per document: counts of the base kinds, their digest, and all spans.

    NULL and empty texts have no spans and the hash of the empty text.
    """
    base = F.concat(*[F.col(f"_{k.name}") for k in BASE_KINDS])
    every = F.concat(*[F.col(f"_{k.name}") for k in BASE_KINDS + MORE_KINDS])
    found = find_spans(docs.select(F.col(id_col), F.col(text_col)), text_col)
    return found.select(
        id_col, *[F.size(f"_{k.name}").cast("long").alias(f"n_{k.name}") for k in BASE_KINDS],
        F.sha2(digest(base), 256).alias("base_sha256"), digest(every).alias("spans"), every.alias("scored_spans"),
    )


def redact(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """``docs`` with every span replaced by its kind in brackets; other columns stay.

    Overlapping spans are replaced by the name of the first.  NULL text stays NULL.
    """
    kinds = BASE_KINDS + MORE_KINDS
    text = F.col(text_col)
    spans = F.array_sort(F.transform(
        F.concat(*[F.col(f"_{k.name}") for k in kinds]), lambda s: F.struct(s["start"], s["end"], s["kind"])))

    def step(acc: Column, s: Column) -> Column:
        gap = F.substr(text, acc["at"] + 1, s["start"] - acc["at"])
        grown = F.array_append(F.array_append(acc["parts"], gap), F.concat(F.lit("["), F.upper(s["kind"]), F.lit("]")))
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"),
                        F.when(s["start"] >= acc["at"], grown).otherwise(acc["parts"]).alias("parts"))

    start = F.struct(F.lit(0).alias("at"), F.array().cast("array<string>").alias("parts"))
    found = find_spans(docs, text_col).withColumn("_spans", spans)
    done = found.withColumn("_spans", F.when(F.size("_spans") > 0, F.aggregate("_spans", start, step)))
    rest = F.substr(text, F.col("_spans.at") + 1, F.length(text))
    clean = F.when(F.col("_spans").isNull(), text).otherwise(F.concat(F.array_join("_spans.parts", ""), rest))
    return done.withColumn(text_col, clean).select(docs.columns)


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Personal data in every document."""
    return report_spans(read_corpus(spark, data_dir, "documents"))
