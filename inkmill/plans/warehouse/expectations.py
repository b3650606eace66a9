"""Data quality expectations for the warehouse, keyed by table and column."""

from inkmill.operators.checks import accepted_range, accepted_values, not_null, unique

EXPECTATIONS = {
    "fact_manga_popularity": {
        "manga_id": [unique(), not_null()],
        "avg_rating": [accepted_range(0, 10)],
        "status": [accepted_values("ongoing", "completed", "hiatus", "cancelled")],
    },
    "dim_manga": {"manga_id": [not_null()]},
    "bridge_creator_biography": {"creator_id": [not_null()]},
    "fact_statistics": {"stat_id": [not_null()]},
}
