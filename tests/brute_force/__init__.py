"""Python reference implementations of jobs that SQL can't express. Each takes a data directory and yields rows."""

from inkmill.statements import load_equivalent_statements
from tests.brute_force import graphs, sites, videos
from tests.support import run_sql

REFERENCE_IMPLEMENTATIONS = {
    function.__name__: function
    for function in (
        sites.mal_work_facts,
        sites.mal_reviews,
        sites.mal_recommendations,
        sites.mal_collect,
        sites.ranking_crawl,
        sites.ap_overviews,
        sites.ap_recommendations,
        sites.ap_reviews,
        sites.ap_collect,
        sites.mu_collect,
        sites.mu_comment_threads,
        sites.stream_comment_append,
        sites.source_record_ingest,
        sites.stream_page_frontier,
        videos.embedded_key_search,
        videos.video_cards,
        videos.video_view_counts,
        videos.video_collect,
        videos.stream_video_upsert,
        videos.bridge_video_search,
        videos.video_visit_plan,
        videos.video_search_progress,
        videos.manga_video_reach,
        graphs.recommendation_rank,
    )
}


def expected_rows(job_name, data_dir):
    """Return a job's expected rows from its Python reference implementation, falling back to its equivalent SQL."""
    return (
        REFERENCE_IMPLEMENTATIONS[job_name](data_dir)
        if job_name in REFERENCE_IMPLEMENTATIONS
        else run_sql(data_dir, load_equivalent_statements()[job_name])[1]
    )
