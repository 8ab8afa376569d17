"""Group documents into connected components by the Hamming distance of their fingerprints."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr, lit

from hireledger.llm.documents import KEY, filter_kept_rows, select_keyed_texts
from hireledger.llm.simhash.fingerprints import fingerprint
from hireledger.llm.simhash.tiles import TILE_ROWS, close_fingerprints
from hireledger.scaling.components import connected_components
from hireledger.scaling.groups import join_summary
from hireledger.sources.scratch import materialize


def simhash_duplicates(
    docs: DataFrame,
    shingle_words: int = 5,
    radius: int = 3,
    tile_rows: int = TILE_ROWS,
    earlier: DataFrame | None = None,
) -> DataFrame:
    """Group documents by linking full-text fingerprints within Hamming distance `radius`.

    Returns `doc_id`, `text_key`, `fingerprint`, `anchor` (the component's minimum fingerprint),
    `component_id` (its minimum id) and `kept` (whether the row has that id) for every row. Texts
    are read once and never shuffled, and fingerprints are deduplicated before comparison.

    For incremental runs, `earlier` is one complete result for other documents, computed with the
    same `shingle_words` and `radius`. Its rows are grouped and returned with the new rows. Their
    texts are not reread, and they are only compared with new fingerprints because their anchors
    already encode the existing edges.

    The radius is inclusive. Text that is null or has no words gets fingerprint 0 and is matched
    normally. Rows with null ids are also matched; `component_id` is null if no member has an id.
    Duplicate rows are all returned, and a shared id does not create an edge. Other columns are
    ignored. Empty input returns an empty result.
    """
    fingerprints = select_keyed_texts(docs).select(
        *KEY, fingerprint("text", shingle_words).alias("fingerprint")
    )
    fingerprints = fingerprints.withColumn("anchor", lit(None).cast("long"))
    if earlier is not None:
        fingerprints = fingerprints.union(earlier.select(fingerprints.columns))
    fingerprints = materialize(fingerprints)
    aggs = map(
        expr, ["min(doc_id) AS least", "count(*) AS holders", "min(anchor) AS anchor"]
    )
    deduplicated = materialize(fingerprints.groupBy("fingerprint").agg(*aggs))
    new_edges = close_fingerprints(
        deduplicated, radius, tile_rows, known="anchor IS NOT NULL"
    )
    existing_edges = deduplicated.filter("anchor != fingerprint").select(
        "anchor", "fingerprint"
    )
    labels = connected_components(new_edges.union(existing_edges))
    duplicates = materialize(
        deduplicated.join(labels.toDF("fingerprint", "label"), "fingerprint", "left")
        .filter("holders > 1 OR label IS NOT NULL")
        .selectExpr("fingerprint", "least", "nvl(label, fingerprint) AS label")
    )
    representatives = duplicates.groupBy("label").agg(
        expr("min(least) AS leader"), expr("min(fingerprint) AS anchor")
    )
    assignments = join_summary(duplicates, representatives, ["label"]).select(
        "fingerprint", "leader", "anchor"
    )
    return (
        join_summary(fingerprints.drop("anchor"), assignments, ["fingerprint"], "left")
        .withColumn("anchor", expr("nvl(anchor, fingerprint)"))
        .selectExpr(
            *KEY, "fingerprint", "anchor", "nvl(leader, doc_id) AS component_id"
        )
        .withColumn("kept", expr("doc_id <=> component_id"))
    )


def drop_simhash_duplicates(
    docs: DataFrame, shingle_words: int = 5, radius: int = 3
) -> DataFrame:
    """Return the rows that `simhash_duplicates` marks as `kept`, preserving all columns."""
    return filter_kept_rows(docs, simhash_duplicates(docs, shingle_words, radius))
