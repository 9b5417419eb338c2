"""Find the first occurrence of each text segment across the corpus."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, collect_list, struct

from watchfloor.llm.documents import DOC_KEY_COLUMNS, key_columns, pack_columns


def with_first_positions(docs: DataFrame, segments_df: DataFrame) -> DataFrame:
    """Return documents packed by ``pack_columns``, with first-occurrence positions in ``firsts``.

    ``segments_df`` has ``DOC_KEY_COLUMNS``, the segment's ``position`` in its document and a 96-bit
    hash split across ``digest`` and ``check``, enough for trillions of segments. Finding first
    occurrences rather than duplicates avoids a join on the digest. Map-side aggregation emits one
    row per digest per task, so even a segment shared by a third of the corpus causes no skew. Texts
    are shuffled once.
    """
    first_occurrence = F.min(struct("doc_rank", "doc_hash", "position")).alias(
        "earliest"
    )
    positions_df = (
        segments_df.groupBy("digest", "check")
        .agg(first_occurrence)
        .select("earliest.*")
        .groupBy(*DOC_KEY_COLUMNS)
        .agg(collect_list("position").alias("firsts"))
    )
    # A shuffle hash join builds on the small position lists and streams the texts without a sort.
    joined_df = pack_columns(docs, **key_columns()).join(
        positions_df.hint("shuffle_hash"), DOC_KEY_COLUMNS, "left"
    )
    return joined_df.select(
        "row", coalesce("firsts", array().cast("array<int>")).alias("firsts")
    )
