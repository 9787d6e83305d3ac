"""Synthetic test posts with known effects."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# On each platform, this interaction type generates five times the reach of the other types.
DOMINANT_INTERACTION_BY_PLATFORM = {
    "Facebook": "likes",
    "Instagram": "likes",
    "LinkedIn": "comments",
    "Twitter": "shares",
}
