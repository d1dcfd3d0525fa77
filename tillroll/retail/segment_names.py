"""Marketing names for the customer segments.

Each segment is named independently from its profile. k-means is not guaranteed to find one segment
of each type, and a one-to-one mapping of four names to four segments could, for example, label a
second high-value segment "at risk". A name may therefore be used more than once, or not at all.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillroll.functions.labels import first_matching_label
from tillroll.retail.customers import STANDARDIZED_RFM
from tillroll.retail.segments import Segmentation

# A segment mean is high or low if it is at least this many standard deviations from the overall mean.
Z_SCORE_THRESHOLD = 0.5

ACTIONS = {
    "VIP": "Reward their loyalty",
    "at risk": "Win them back",
    "new": "Encourage the next order",
    "occasional": "Remind them with seasonal offers",
}


def classify_segment(
    recency: Column, frequency: Column, monetary: Column, is_low_frequency: Column
) -> Column:
    """Return the segment name for a standardized RFM profile.

    The first matching rule applies: ``at risk`` for a long time since the last purchase, regardless
    of spend; ``VIP`` for high frequency or monetary value; ``new`` for a recent purchase with few
    orders; and ``occasional`` for any other profile with a non-null recency.
    """
    return first_matching_label(
        {
            "at risk": recency >= Z_SCORE_THRESHOLD,
            "VIP": F.greatest(frequency, monetary) >= Z_SCORE_THRESHOLD,
            "new": (recency <= -Z_SCORE_THRESHOLD) & is_low_frequency,
            "occasional": recency.isNotNull(),
        }
    )


def with_segment_name(df: DataFrame, segmentation: Segmentation) -> DataFrame:
    """Add a ``segment_name`` column based on each row's ``cluster_id``."""
    cluster_means = [
        segmentation.clustering.mean_of(F.col("cluster_id"), name)
        for name in STANDARDIZED_RFM
    ]
    is_low_frequency = F.get(
        F.lit(segmentation.orders_rarely).cast("array<boolean>"), "cluster_id"
    )
    return df.withColumn(
        "segment_name", classify_segment(*cluster_means, is_low_frequency)
    )


def name_segments(segmentation: Segmentation) -> DataFrame:
    """Return each segment's profile with its name and a ``suggested_action`` for marketing."""
    action = first_matching_label(
        {text: F.col("segment_name") == name for name, text in ACTIONS.items()}
    )
    named_profiles = with_segment_name(segmentation.profiles(), segmentation)
    return named_profiles.withColumn("suggested_action", action)
