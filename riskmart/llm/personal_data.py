"""Find personal data, and the words that give it away, in every text.

Patterns find e-mail addresses, IPv4 addresses, payment cards and phone numbers.
Masking those alone may not protect anyone when a word near them still points to
the same entity.  So a second step measures, over all lines of the corpus, how
much a word discloses.  A line is near an entity if it, or the line above or below,
holds the entity.  A word discloses an entity when their pointwise mutual
information reaches a share ``disclosure`` of the near lines' own information
content, -log p(near).  Such words on near lines are reported as spans of kind
``term``; ``redact`` replaces each span by its kind.

Any word that is rare enough meets that bar by standing next to an entity once.  So the two
must meet again, at another occurrence of the entity, and those further meetings must
be unlikely to be chance.

Everything runs as DataFrame functions.  The patterns are written without
nested backtracking, so that very long tokens neither overflow the stack nor
take quadratic time.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from riskmart.operators.common import checkpointed

#: Each kind's pattern; a match starts at the start of a token or right after the last match.
PATTERNS = {
    "email": r"(?:(?<![A-Za-z0-9._%+-])|\G)[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
    "ip": r"(?:(?<![0-9])|\G)[0-9]++\.[0-9]++\.[0-9]++\.[0-9]++",
    "card": r"[0-9](?:[\x20-]?[0-9])++",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}
#: What a text must hold for the pattern to match at all; cheap to look for.
HINTS = {"email": "@", "ip": r"[0-9]\.[0-9]", "card": "[0-9]", "phone": r"\+[0-9]"}
SPAN = "struct<start:int,end:int,value:string>"


def matches(text: str, pattern: str) -> str:
    """SQL for all matches of ``pattern`` in ``text`` as an array of (start, end, value) structs."""
    hits = f"regexp_extract_all({text}, r'{pattern}', 0)"
    return (
        f"aggregate(zip_with({hits}, slice(split({text}, r'{pattern}', -1), 1, size({hits})), "
        f"(hit, gap) -> named_struct('hit', hit, 'gap', gap)), "
        f"named_struct('at', 0, 'spans', cast(array() as array<{SPAN}>)), "
        f"(acc, x) -> named_struct('at', acc.at + length(x.gap) + length(x.hit), 'spans', "
        f"cast(concat(acc.spans, array(named_struct('start', acc.at + length(x.gap), 'end', "
        f"acc.at + length(x.gap) + length(x.hit), 'value', x.hit))) as array<{SPAN}>)), "
        f"acc -> acc.spans)")


def _valid(kind: str) -> str:
    """SQL condition on a match ``x`` that its kind demands."""
    if kind == "ip":
        return (r"forall(split(x.value, r'\.'), p -> length(ltrim('0', p)) <= 3 "
                r"and cast(right(p, 3) as int) <= 255)")
    if kind == "card":
        digits = "regexp_replace(x.value, '[^0-9]', '')"
        doubled = ("transform(split(reverse(" + digits + "), ''), (d, i) -> "
                   "if(i % 2 = 1, cast(d as int) * 2, cast(d as int)))")
        return (f"if(length({digits}) between 16 and 19, "
                f"aggregate({doubled}, 0, (s, d) -> s + if(d > 9, d - 9, d)) % 10 = 0, false)")
    if kind == "phone":
        return "length(regexp_replace(x.value, '[^0-9]', '')) between 8 and 15"
    return "true"


def pattern_spans(text_col: str) -> Column:
    """All pattern spans of a text, by kind in the order of PATTERNS and then by start."""
    parts = [
        f"if(rlike({text_col}, r'{HINTS[kind]}'), transform(filter({matches(text_col, pattern)}, "
        f"x -> {_valid(kind)}), x -> named_struct('kind', '{kind}', 'start', x.start, 'end', x.end, "
        f"'value', x.value)), array())"
        for kind, pattern in PATTERNS.items()]
    return F.expr(f"concat({', '.join(parts)})")


def _near_lines(docs: DataFrame, id_col: str, text_col: str) -> DataFrame:
    """(id, entity, at, number, offset, line): each line near an entity that stands on line ``at``."""
    spans = (docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("body"))
             .where("body is not null")
             .withColumn("found", pattern_spans("body")).where("size(found) > 0")
             .select("id", F.split("body", "\n", -1).alias("lines"), F.explode(F.expr(
                 "array_distinct(transform(found, s -> named_struct('entity', s.value, 'at', "
                 r"length(regexp_replace(left(body, s.start), '[^\n]++', '')))))")).alias("s")))
    number = F.explode(F.expr("sequence(greatest(s.at - 1, 0), least(s.at + 1, size(lines) - 1))"))
    return (spans.withColumn("number", number)
            .select("id", "s.entity", "s.at", "number",
                    F.expr("length(array_join(slice(lines, 1, number), '\n')) + if(number > 0, 1, 0)").alias("offset"),
                    F.expr("lines[number]").alias("line"))
            .distinct())


def disclosing_terms(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                     disclosure: float = 0.9, chance: float = 0.05,
                     min_letters: int = 3) -> DataFrame:
    """Words that disclose an entity near them: rows (id, start, end, term).

    A word has ``min_letters`` letters or more.  All counts are of lines, copies included.  After their
    first meeting, a word and an entity meet again at so many of its occurrences that chance would
    bring it about with a probability of at most ``chance``.
    """
    word = rf"\p{{L}}{{{min_letters},}}+"
    near = checkpointed(_near_lines(docs, id_col, text_col))
    shared = checkpointed(
        near.withColumn("w", F.explode(F.expr(matches("line", word))))
        .where("instr(entity, w.value) = 0")
        .select("id", "entity", "at", "number", F.lower("w.value").alias("term"),
                (F.col("offset") + F.col("w.start")).alias("start"),
                (F.col("offset") + F.col("w.end")).alias("end")))
    # one row per document first, so that an entity of many documents is counted in parts
    pairs = (shared.groupBy("entity", "term", "id")
             .agg(F.size(F.collect_set("number")).alias("lines"), F.size(F.collect_set("at")).alias("times"))
             .groupBy("entity", "term").agg(F.sum("lines").alias("both"), F.sum("times").alias("times"))
             .where("both > 1 and times > 1"))
    entities = (near.groupBy("entity", "id").agg(F.size(F.collect_set("number")).alias("lines"))
                .groupBy("entity").agg(F.sum("lines").alias("n_near")))
    lines = docs.select(F.explode(F.split(text_col, "\n", -1)).alias("line"))
    terms = (lines.select(F.explode(F.expr(
        f"array_distinct(regexp_extract_all(lower(line), r'{word}', 0))")).alias("term"))
        .groupBy("term").agg(F.count("*").alias("n_term")))
    total = lines.agg(F.count("*").alias("n"))
    # a bound on the chance of ``again`` or more meetings where ``expected`` are expected
    unlikely = (F.col("again") > F.col("expected")) & (
        F.col("again") * F.log(F.col("again") / F.col("expected")) - F.col("again") + F.col("expected")
        >= -F.log(F.lit(chance)))
    # log(both * n / (n_near * n_term)) >= disclosure * log(n / n_near)
    telling = checkpointed(
        pairs.join(entities, "entity").join(terms, "term")
        .withColumn("n", checkpointed(total).scalar())
        .withColumn("again", F.least("both", "times") - 1)
        .withColumn("expected", (F.col("n_near") - 1) * (F.col("n_term") - 1) / F.col("n"))
        .where(unlikely & (F.log(F.col("both") * F.col("n") / (F.col("n_near") * F.col("n_term")))
                           >= disclosure * F.log(F.col("n") / F.col("n_near"))))
        .select("entity", "term"))
    return shared.join(telling, ["entity", "term"]).select("id", "start", "end", "term").distinct()


def find_personal_data(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                       **options) -> DataFrame:
    """One row per document: its id and ``spans``, structs (kind, start, end, value).

    Positions count characters; ends are exclusive.  Pattern spans come first, by
    kind and start, then ``term`` spans by start.  A null or empty text has no
    spans.  Repeated rows come out repeated; ids should be unique, as the term
    spans of rows that share an id are put together.
    """
    terms = (disclosing_terms(docs, id_col, text_col, **options).groupBy("id")
             .agg(F.array_sort(F.collect_set(F.struct(
                 F.lit("term").alias("kind"), "start", "end", F.col("term").alias("value"))))
                  .alias("terms")))
    found = docs.select(F.col(id_col).alias("doc"), F.coalesce(text_col, F.lit("")).alias("body")).select(
        "doc", pattern_spans("body").alias("base"))
    return found.join(terms, found.doc.eqNullSafe(terms.id), "left").select(
        F.col("doc").alias(id_col),
        F.expr("if(terms is null, base, concat(base, terms))").alias("spans"))


def redact(text_col: str, spans_col: str) -> Column:
    """The text with every span replaced by its kind in square brackets, like ``[email]``.

    Where spans overlap, the one that starts first stands for both.
    """
    return F.expr(
        f"aggregate(array_sort(transform({spans_col}, s -> named_struct('start', s.start, 'end', s.end, "
        f"'kind', s.kind))), named_struct('at', 0, 'out', cast('' as string)), "
        f"(acc, s) -> named_struct('at', greatest(acc.at, s.end), 'out', if(s.start < acc.at, acc.out, "
        f"concat(acc.out, substring({text_col}, acc.at + 1, s.start - acc.at), '[', s.kind, ']'))), "
        f"acc -> concat(acc.out, substring({text_col}, acc.at + 1)))")
