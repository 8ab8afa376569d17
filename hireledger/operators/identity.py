"""Entity resolution for people and applications recorded under multiple ids."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode_outer,
    expr,
    lit,
    struct,
    when,
)

from hireledger.domain import APPLICATION_KEY, MILESTONES
from hireledger.functions.text import trim_and_lower_ascii
from hireledger.scaling.components import connected_components
from hireledger.scaling.groups import Groups
from hireledger.sources.scratch import materialize

# Maximum size of a block (texts identical outside one quarter) that is compared pairwise.
_SMALL_BLOCK_SIZE = 32
# Approximate maximum size of a block (texts identical outside one span) sent to a single task.
_LARGE_BLOCK_SIZE = 10_000

# A span covers quarters `first` through `last` of a text.
_QUARTER_SPANS = ((0, 0), (1, 1), (2, 2), (3, 3))
_HEAD, _TAIL = (0, 0), (1, 3)
_BLOCKING_KEY_SQL = (
    "xxhash64(first, last, left(text, first * width), right(text, (3 - last) * width))"
)


def find_redundant_duplicates(events: DataFrame) -> DataFrame:
    """Return the event_id of each redundant duplicate and the `kept_event_id` of the row to keep.

    The row with the most milestones is kept, with ties broken in favor of the newest.
    """
    dedup_key = [*APPLICATION_KEY, "application_time"]
    progress_sql = " + ".join(
        f"INT({milestone} IS NOT NULL)" for milestone in MILESTONES
    )
    applications = events.selectExpr(
        "event_id", *dedup_key, f"{progress_sql} AS progress"
    )
    return (
        Groups(applications, dedup_key)
        .with_totals(
            applications, kept_event_id="max_by(event_id, struct(progress, event_id))"
        )
        .filter("event_id != kept_event_id")
        .select("event_id", "kept_event_id")
    )


def one_edit_pairs(texts: DataFrame, column: str) -> DataFrame:
    """Find all pairs of rows whose texts have a Levenshtein distance of exactly 1.

    Returns the rows as structs `a` and `b`, with the text that sorts first in `a`. `texts` is
    scanned twice, or three times if very many texts are similar.

    A single edit falls in one quarter of the longer text and leaves the rest unchanged, so texts
    are blocked on the content outside each quarter. Small blocks are compared pairwise, and larger
    ones are joined on single-character deletion variants. Neither strategy misses a pair.
    """
    text = f"one.{column}"
    other_text = f"other.{column}"
    is_match = f"{text} < {other_text} AND levenshtein({text}, {other_text}, 1) = 1"
    pairs = materialize(
        _find_candidate_pairs(texts, column).filter(f"other IS NULL OR {is_match}")
    )
    unpaired = pairs.filter("other IS NULL").selectExpr(
        f"{text} AS text", "one", "outside AS crowd"
    )
    oversized_blocks = _with_blocking_keys(unpaired, *_QUARTER_SPANS).filter(
        "outside = crowd"
    )
    return (
        pairs.select("one", "other")
        .union(_sharing_a_deletion(oversized_blocks, column))
        .filter(is_match)
        .selectExpr("one AS a", "other AS b")
        .distinct()
    )


def _find_candidate_pairs(texts: DataFrame, column: str) -> DataFrame:
    """Pair rows (`one`, `other`) by blocking key `outside`. `other` is null in oversized blocks.

    Texts that match outside a later quarter share their first quarter, the head. Each text is
    therefore shuffled once for its head and once for its whole tail, which is split into quarters
    after the shuffle. Only tails whose head is a hot key are split beforehand, to avoid skew.
    """
    aliases = {
        name: "text" if name == column else f"given_{name}" for name in texts.columns
    }
    record = struct(*(col(aliases[name]).alias(name) for name in texts.columns))
    texts = texts.toDF(*aliases.values())
    groups = Groups(
        _with_blocking_keys(texts, _TAIL, *_QUARTER_SPANS),
        ["outside"],
        at_most=_LARGE_BLOCK_SIZE,
    )

    def pair_within_blocks(spans: DataFrame) -> DataFrame:
        # Tails are exploded after the shuffle, so their partitions must not be coalesced by size.
        num_partitions = int(
            spans.sparkSession.conf.get("spark.sql.shuffle.partitions")
        )
        # Hashes do not compress, so recompute the key instead of shuffling it.
        shuffled = spans.repartition(
            num_partitions, expr(_BLOCKING_KEY_SQL)
        ).withColumn("span", expr(_BLOCKING_KEY_SQL))
        window = Window.partitionBy("outside", "span")
        block_rows = collect_list(when(col("size") <= _SMALL_BLOCK_SIZE, record)).over(
            window
        )
        return (
            _split_into_quarters(shuffled)
            .withColumn("size", count("*").over(window))
            .filter("size > 1")
            .withColumn("few", block_rows)
            .select("outside", record.alias("one"), explode_outer("few").alias("other"))
        )

    def mark_oversized(quarters: DataFrame) -> DataFrame:
        return quarters.select("outside", record.alias("one"), lit(None).alias("other"))

    return groups.route(
        _split_into_quarters(_with_blocking_keys(texts, _HEAD, _TAIL), groups.is_hot),
        pair_within_blocks,
        mark_oversized,
    )


def _with_blocking_keys(texts: DataFrame, *spans: tuple[int, int]) -> DataFrame:
    """Explode texts by span, adding the quarter `width` and a hash of the text `outside` the span.

    Widths are computed both for the text's own length and for a match one character longer.
    """
    widths_sql = "array_distinct(array(length(text) DIV 4, (length(text) + 1) DIV 4))"
    return (
        texts.selectExpr("*", f"explode(CAST({widths_sql} AS ARRAY<INT>)) AS width")
        .selectExpr(
            "*", f"inline(array({', '.join(map(str, spans))})) AS (first, last)"
        )
        .withColumn("outside", expr(_BLOCKING_KEY_SQL))
    )


def _split_into_quarters(spans: DataFrame, condition: str = "true") -> DataFrame:
    """Split spans that match the SQL condition into single quarters, leaving the rest unchanged."""
    return (
        spans.withColumn(
            "part", expr(f"explode(sequence(first, if({condition}, last, first)))")
        )
        .withColumns(
            {"first": col("part"), "last": expr(f"if({condition}, part, last)")}
        )
        .withColumn("outside", expr(_BLOCKING_KEY_SQL))
    )


def _sharing_a_deletion(quarters: DataFrame, column: str) -> DataFrame:
    """Pair rows (`one`, `other`) whose texts match after deleting one character from a quarter.

    The number of texts that can share a deletion variant is bounded by its length and the
    alphabet size, not by the row count.
    """
    positions = (
        "sequence(first * width + 1, if(last = 3, length(text), (last + 1) * width))"
    )
    # Position 0 represents the original text, with no deletion.
    variant_hash = "xxhash64(concat(left(text, cut - 1), substr(text, cut + 1)))"
    text_hash = f"xxhash64(one.{column})"
    is_shared = f"min({text_hash}) OVER (PARTITION BY rest) != max({text_hash}) OVER (PARTITION BY rest)"
    deletions = materialize(
        quarters.selectExpr("*", f"explode(array_append({positions}, 0)) AS cut")
        .selectExpr(f"{variant_hash} AS rest", "cut", "one")
        .withColumn("shared", expr(is_shared))
        .filter("shared")
        .drop("shared")
    )
    return (
        deletions.join(deletions.toDF("rest", "other_cut", "other"), "rest")
        .filter("cut = other_cut OR 0 IN (cut, other_cut)")
        .select("one", "other")
    )


def near_duplicate_emails(candidates: DataFrame) -> DataFrame:
    """Return pairs of email addresses at edit distance 1, with their registration counts."""
    addresses = materialize(
        candidates.filter("contains(email, '@')")
        .groupBy(trim_and_lower_ascii("email").alias("address"))
        .agg(expr("count(*) AS registrations"))
    )
    return one_edit_pairs(addresses, "address").selectExpr(
        "a.address AS email_a",
        "b.address AS email_b",
        "a.registrations AS candidates_a",
        "b.registrations AS candidates_b",
    )


def candidate_identity_clusters(candidates: DataFrame) -> DataFrame:
    """Assign each candidate a `person_id` by matching transitively on email, or on name and job."""
    match_keys = (
        candidates.withColumns(
            {
                "email": trim_and_lower_ascii("email"),
                "name": trim_and_lower_ascii("name"),
            }
        )
        .selectExpr(
            "candidate_id",
            "stack(2, if(contains(email, '@'), email, NULL), NULL, nullif(name, ''), job_id)"
            " AS (trait, job)",
        )
        .filter("trait IS NOT NULL")
    )
    # Link each candidate to the lowest id with the same match key: one edge per row, not per pair.
    edges = (
        Groups(match_keys, ["trait", "job"])
        .with_totals(match_keys, first_holder="min(candidate_id)")
        .filter("candidate_id != first_holder")
        .selectExpr("candidate_id AS a", "first_holder AS b")
    )
    components = materialize(connected_components(edges))
    clusters = (
        Groups(components, ["component"])
        .with_totals(components, least_id="min(node)", size="count(*)")
        .withColumnRenamed("node", "candidate_id")
    )
    return candidates.join(clusters, "candidate_id", "left").selectExpr(
        "candidate_id",
        "nvl(least_id, candidate_id) AS person_id",
        "nvl(size, 1) AS registrations",
    )
