"""Exact deduplication by a tree merge of sorted digest runs, using only DataFrame functions.

Each input partition maps to a lane (a leaf of the merge tree) that sorts its text digests into
runs. In each round, runs are merged into their parent lane in a binomial tree, keeping one entry
per distinct text. The digest space is partitioned into ranges with one tree each, which limits
runs to a few hundred entries and avoids a single root task. Each range's tree is merged within one
task, so tree depth adds no shuffles. The texts themselves are never shuffled.

Entries are merged only when their SHA-256 digests match and two independent checks, the byte length
and an XXH64 hash, also match.
"""

from typing import Literal

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.llm.frames import filter_by_keys, text_or_empty, temp_column_name
from tillroll.workspace import pin

TARGET_RUN_ENTRIES = 256
MAX_LANES = 4096


def find_exact_duplicates(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    fan_in: int = 8,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the id, ``keep_id``, ``group_size``, ``kept`` and binary ``sha256`` of each input row.

    Among identical texts, the row with the smallest or largest id is kept. Each round merges
    ``fan_in`` runs: 2 gives a standard binomial tree, and 8 merges three of its levels at once.

    Null texts are treated as empty, and texts are hashed without truncation. A row with a null id
    is kept only if its group has no non-null id. Duplicate rows are all counted, and exactly one
    row per group is ``kept``. Other columns are ignored, and empty input gives an empty result.
    """
    if keep not in ("smallest", "largest") or fan_in < 2:
        raise ValueError("keep must be 'smallest' or 'largest', and fan_in at least 2")
    text = text_or_empty(text_col)
    hashed_df = pin(
        documents.select(
            F.col(id_col).cast("long").alias("id"),
            F.struct(
                _digest(text).alias("digest"),
                F.octet_length(text).alias("size"),
                F.xxhash64(text).alias("witness"),
            ).alias("content"),
            (F.spark_partition_id() % MAX_LANES).alias("lane"),
            F.monotonically_increasing_id().alias("row"),
        )
    )

    # The merge always keeps the smallest rank. Bitwise NOT reverses the sort order of the ids.
    apply_order = F.bitwise_not if keep == "largest" else F.col
    row_count, max_lane = hashed_df.agg(
        F.count("*"), F.zeroifnull(F.max("lane"))
    ).first()
    runs = _build_sorted_runs(
        hashed_df, apply_order("id"), ranges=row_count // TARGET_RUN_ENTRIES + 1
    )
    stride = 1
    while stride <= max_lane:
        stride *= fan_in
        runs = _merge_sorted_runs(runs, stride)

    # Runs are never empty. With plain inline, Spark would add a non-empty filter that duplicates
    # the last round's merge expression and rescans the whole run for each entry.
    entries = runs.select(F.inline_outer("run"))
    # Include the source lane in the join key to spread a skewed group across all of its lanes.
    lane_entries = entries.withColumn("lane", F.explode("lanes"))
    return hashed_df.join(lane_entries, ["content", "lane"]).select(
        F.col("id").alias(id_col),
        apply_order("best.rank").alias("keep_id"),
        F.col("copies").alias("group_size"),
        (F.col("row") == F.col("best.row")).alias("kept"),
        F.col("content.digest").alias("sha256"),
    )


def drop_exact_duplicates(
    documents: DataFrame,
    keep: Literal["smallest", "largest"] = "smallest",
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Return the rows kept by ``find_exact_duplicates``, one per text, with all their columns."""
    flagged_df = find_exact_duplicates(
        documents, keep, id_col=id_col, text_col=text_col
    )
    has_keep_id = F.col(id_col).eqNullSafe(F.col("keep_id")).alias("is_twin")
    drop_keys = pin(
        flagged_df.filter(~F.col("kept"))
        .select(id_col, "sha256", has_keep_id)
        .distinct()
    )
    join_keys = {id_col: F.col(id_col), "sha256": _digest(text_or_empty(text_col))}
    retained_df = filter_by_keys(documents, drop_keys, join_keys, "left_anti")

    # If a duplicate has the same id and text as the kept row, the anti-join removes both.
    # Restore one row for each such key.
    shared_keys = drop_keys.filter("is_twin")
    digest_col = temp_column_name()
    if shared_keys.isEmpty():
        return retained_df
    duplicates_df = filter_by_keys(documents, shared_keys, join_keys, "left_semi")
    return retained_df.union(
        duplicates_df.withColumn(digest_col, join_keys["sha256"])
        .dropDuplicates([digest_col])
        .drop(digest_col)
    )


def _digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _build_sorted_runs(rows: DataFrame, rank: Column, ranges: int) -> DataFrame:
    """Build a sorted ``run`` per digest range and lane, with one entry per distinct text."""
    candidate = F.struct(F.isnull("id").alias("unnamed"), rank.alias("rank"), "row")
    entries = rows.groupBy("lane", "content").agg(
        F.min(candidate).alias("best"), F.count("*").alias("copies")
    )
    digest_prefix = F.conv(F.hex(F.substring("content.digest", 1, 6)), 16, 10).cast(
        "long"
    )
    digest_range = F.floor(digest_prefix / 2**48 * ranges).alias("digest_range")
    entry = F.struct("content", "best", "copies", F.array("lane").alias("lanes"))
    # Every merge round groups within a digest range, so all rounds reuse this partitioning.
    entries = entries.select("*", digest_range).repartition("digest_range")
    return entries.groupBy("digest_range", "lane").agg(
        F.sort_array(F.collect_list(entry)).alias("run")
    )


def _merge_sorted_runs(runs: DataFrame, stride: int) -> DataFrame:
    """Merge the runs of each group of ``stride`` adjacent lanes into the group's first lane."""
    parent_lane = (F.col("lane") - F.col("lane") % stride).alias("lane")
    # Spark sorts arrays of structs with a merge sort that takes advantage of presorted runs.
    merged_df = runs.groupBy("digest_range", parent_lane).agg(
        F.sort_array(F.flatten(F.collect_list("run"))).alias("run")
    )
    run, starts = F.col("run"), F.col("heads")
    group_starts_expr = F.filter(
        F.sequence(F.lit(0), F.size(run) - 1),
        lambda pos: ~F.get(run, pos).content.eqNullSafe(F.get(run, pos - 1).content),
    )
    groups = F.transform(
        starts,
        lambda pos, i: F.slice(
            run, pos + 1, F.coalesce(F.get(starts, i + 1), F.size(run)) - pos
        ),
    )
    return merged_df.withColumn("heads", group_starts_expr).select(
        "digest_range", "lane", F.transform(groups, _merge_entries).alias("run")
    )


def _merge_entries(entries: Column) -> Column:
    """Merge the sorted entries for one text into a single entry."""
    total_count = F.aggregate(
        entries.copies, F.lit(0).cast("long"), lambda acc, n: acc + n
    )
    return F.struct(
        entries[0].content.alias("content"),
        entries[0].best.alias("best"),
        total_count.alias("copies"),
        F.flatten(entries.lanes).alias("lanes"),
    )
