"""`python -m inkmill.llm <job>` runs a corpus job, with the same options as the main CLI."""

from inkmill.cli import main
from inkmill.llm import queries

JOBS = (
    queries.token_counts,
    queries.near_duplicate_groups,
    queries.language_model_scores,
    queries.document_fingerprints,
    queries.source_mix,
    queries.packed_sequences,
    queries.nearest_vectors,
    queries.toxicity_scores,
    queries.personal_data_spans,
    queries.file_licenses,
    queries.conversation_trie,
    queries.token_ids,
    queries.token_round_trip,
    queries.phrase_collocations,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
