"""Patterns among tickets: attributes that go together and misspelled street names."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from curbside.operators.materialize import stage
from curbside.plans.tickets import PARSED_SUMMONSES_SQL

ATTRIBUTES = [
    "violation_code",
    "vehicle_body_type",
    "registration_state",
    "vehicle_make",
    "plate_type",
    "issuing_agency",
    "street_name",
]


def ticket_attribute_rules(
    tickets: DataFrame,
    columns: list[str] = ATTRIBUTES,
    min_percent: int = 1,
    min_confidence: float = 0.5,
) -> DataFrame:
    """Rules "tickets with these attributes mostly have that one too": ``given, implied, n,
    support, confidence, lift``, from sets that at least ``min_percent`` of all tickets have.

    Only attributes that are frequent by themselves can be in a frequent set.  Tickets that agree
    in these are counted together, and so are the sets that they have.  A ticket has
    ``2 ** len(columns)`` sets, so at most ``100 / min_percent`` times as many are frequent,
    whatever the number of tickets.
    """
    texts = [F.concat(F.lit(f"{c}="), F.col(c).cast("string")) for c in columns]
    baskets = stage(tickets.select(F.array_compact(F.array(*texts)).alias("items")), "ticket-attributes")
    total = baskets.count()
    if not total:
        return tickets.sparkSession.createDataFrame(
            [], "given array<string>, implied string, n long, support double, confidence double, lift double"
        )
    def frequent(counts: DataFrame) -> DataFrame:
        return counts.filter(F.col("freq") * 100 >= total * min_percent)

    single = frequent(baskets.select(F.explode("items").alias("item")).groupBy("item").agg(F.count("*").alias("freq")))
    # at most 100 / min_percent values of each column
    known = F.lit([row["item"] for row in single.collect()]).cast("array<string>")
    alike = baskets.groupBy(F.array_sort(F.array_intersect("items", known)).alias("items")).agg(F.count("*").alias("freq"))
    subsets = F.expr(
        "transform(sequence(1, shiftleft(1, size(items)) - 1), way -> filter(items, (x, i) -> getbit(way, i) = 1))"
    )
    found = alike.filter(F.size("items") > 0).select(F.explode(subsets).alias("items"), "freq")
    sets = stage(frequent(found.groupBy("items").agg(F.sum("freq").alias("freq"))), "frequent-attributes")
    rules = sets.filter(F.size("items") > 1).select(
        F.explode("items").alias("implied"), "items", F.col("freq").alias("n")
    )
    rules = rules.withColumn("given", F.array_remove("items", F.col("implied")))
    given = F.broadcast(sets.select(F.col("items").alias("given"), F.col("freq").alias("a")))
    implied = F.broadcast(sets.filter(F.size("items") == 1).select(F.col("items")[0].alias("implied"), F.col("freq").alias("b")))
    n = F.col("n")
    return (
        rules.join(given, "given")
        .join(implied, "implied")
        .filter(n >= F.col("a") * min_confidence)
        .select(
            "given",
            "implied",
            "n",
            (n / total).alias("support"),
            (n / F.col("a")).alias("confidence"),
            (n * F.lit(float(total)) / (F.col("a").cast("double") * F.col("b"))).alias("lift"),
        )
    )


#: Words of more characters are compared by shared parts, shorter ones by what is left of them
#: after deletions.
SHORT_WORD = 20


def _deletions(word: Column) -> Column:
    """The word with each of its characters taken out in turn."""
    places = F.sequence(F.lit(1), F.length(word))
    return F.transform(
        places, lambda i: F.concat(F.substring(word, F.lit(1), i - 1), F.substring(word, i + 1, F.length(word)))
    )


def _parts(word: Column) -> Column:
    """Three parts of a long word, and all stretches that a word within two edits can have as
    one of its parts: ``size:part:text``.  Two edits leave one part of three untouched, moved by
    two characters at most."""

    def part(size: Column, i: int, shift: int) -> Column:
        start = F.floor(size * i / 3).cast("int")
        width = F.floor(size * (i + 1) / 3).cast("int") - start
        at = start + shift
        text = F.substring(word, at + 1, width)
        inside = (at >= 0) & (at + width <= F.length(word))
        return F.when(inside, F.concat_ws(":", size.cast("string"), F.lit(str(i)), text))

    sizes = [F.length(word) + change for change in range(-2, 3)]
    return F.array_compact(F.array(*(part(size, i, shift) for size in sizes for i in range(3) for shift in range(-2, 3))))


def _traces(word: Column) -> Column:
    """Texts of which two words share at least one if two edits turn one into the other."""
    once = _deletions(word)
    short = F.concat(F.array(word), once, F.flatten(F.transform(once, _deletions)))
    length = F.length(word)
    none = F.array().cast("array<string>")
    return F.array_distinct(
        F.concat(
            F.when(length <= SHORT_WORD, short).otherwise(none),
            # lengths up to two apart may fall on both sides of the limit
            F.when(length > SHORT_WORD - 2, _parts(word)).otherwise(none),
        )
    )


def _with_company(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows whose key is shared by names of different frequency."""
    shared = rows.groupBy(*key).agg(F.max("n").alias("most"), F.min("n").alias("least")).filter("most > least")
    return rows.join(shared.select(*key), key)


def suggest_street_corrections(tickets: DataFrame, most_edits: int = 2) -> DataFrame:
    """Streets whose name is within ``most_edits`` (up to two) edits of a more common one:
    ``street, n, correction, correction_n, edits``.

    Names may differ in one word only, of at least five characters and without a digit.  The
    candidates are distinct names that agree in all other words and share a trace of this one,
    so no two unrelated names meet.
    """
    name = F.upper(F.trim(F.regexp_replace("street_name", " +", " ")))
    streets = stage(
        tickets.filter("street_name IS NOT NULL").groupBy(name.alias("street")).agg(F.count("*").alias("n")), "streets"
    )
    words = streets.select("street", "n", F.split("street", " ").alias("words"))
    each = words.select("street", "n", "words", F.posexplode("words").alias("place", "word"))
    # the other words, with the place of this one
    rest = F.concat_ws(
        " ", "place", F.slice("words", F.lit(1), F.col("place")), F.slice("words", F.col("place") + 2, F.size("words"))
    )
    open_word = each.filter((F.length("word") >= 5) & ~F.col("word").rlike("[0-9]")).select(
        "street", "n", "word", rest.alias("frame")
    )
    # few names fit in one small file but have many traces, so they are dealt to all cores
    cores = streets.sparkSession.sparkContext.defaultParallelism
    framed = _with_company(stage(open_word, "street-words"), ["frame"]).repartition(cores, "street")
    traced = stage(framed.withColumn("trace", F.explode(_traces(F.col("word")))), "street-traces")
    members = stage(_with_company(traced, ["frame", "trace"]), "street-candidates")
    other = members.select(
        "frame", "trace", F.col("street").alias("correction"), F.col("word").alias("right"), F.col("n").alias("correction_n")
    )
    pairs = (
        members.join(other, ["frame", "trace"])
        .filter("correction_n > n")
        .select("street", "n", "word", "right", "correction", "correction_n")
        .distinct()
        .withColumn("edits", F.levenshtein("word", "right", most_edits))
        .filter("edits >= 0")
    )
    best = F.min(F.struct("edits", (-F.col("correction_n")).alias("rarer"), "correction")).alias("best")
    return pairs.groupBy("street", "n").agg(best).select(
        "street", "n", "best.correction", (-F.col("best.rarer")).alias("correction_n"), "best.edits"
    )


# ---------------------------------------------------------------- DuckDB statements

_SETS = ", ".join(f"CASE WHEN {c} IS NOT NULL THEN '{c}=' || {c} END" for c in ATTRIBUTES)

TICKET_ATTRIBUTE_RULES_SQL = "WITH " + PARSED_SUMMONSES_SQL + f""",
baskets AS (SELECT list_filter([{_SETS}], lambda x: x IS NOT NULL) AS items FROM tickets),
total AS (SELECT count(*) AS total FROM baskets),
subsets AS (
  SELECT list_sort(list_filter(items, lambda x, i: (way >> (i - 1)) & 1 = 1)) AS items
  FROM baskets, range(1, {1 << len(ATTRIBUTES)}) ways(way) WHERE way < (1 << len(items))
),
frequent AS (SELECT items, count(*) AS n FROM subsets, total GROUP BY items, total HAVING count(*) * 100 >= total),
rules AS (
  SELECT list_filter(items, lambda x: x <> implied) AS given, implied, n
  FROM (SELECT items, unnest(items) AS implied, n FROM frequent WHERE len(items) > 1)
)
SELECT given, implied, rules.n, rules.n / total AS support, rules.n / a.n AS confidence,
       rules.n * total / (CAST(a.n AS DOUBLE) * b.n) AS lift
FROM rules JOIN frequent a ON a.items = given JOIN frequent b ON b.items = [implied], total
WHERE rules.n * 2 >= a.n
"""

# DuckDB counts the edits of bytes; letters beyond ASCII become single bytes that no name has
SUGGEST_STREET_CORRECTIONS_SQL = "WITH " + PARSED_SUMMONSES_SQL + """,
streets AS (
  SELECT upper(trim(regexp_replace(street_name, ' +', ' ', 'g'))) AS street, count(*) AS n
  FROM tickets WHERE street_name IS NOT NULL GROUP BY 1
),
words AS (SELECT street, n, string_split(street, ' ') AS words FROM streets),
places AS (SELECT *, unnest(range(1, len(words) + 1)) AS place FROM words),
frames AS (
  SELECT street, n, place, words[:place - 1] AS before, words[place + 1:] AS after,
    translate(words[place], 'ÀÁÂÃÄÅÆÇÈÉÊËÌÍÎÏÐÑÒÓÔÕÖØÙÚÛÜÝÞ', 'abcdefghijklmnopqrstuvwxyz{|}~') AS word
  FROM places WHERE length(words[place]) >= 5 AND NOT regexp_matches(words[place], '[0-9]')
)
SELECT a.street, a.n, b.street AS correction, b.n AS correction_n,
       CAST(levenshtein(a.word, b.word) AS INTEGER) AS edits
FROM frames a JOIN frames b
  ON a.place = b.place AND a.before = b.before AND a.after = b.after AND b.n > a.n
  AND abs(length(a.word) - length(b.word)) <= 2
WHERE levenshtein(a.word, b.word) <= 2
QUALIFY row_number() OVER (PARTITION BY a.street ORDER BY edits, b.n DESC, b.street) = 1
"""
