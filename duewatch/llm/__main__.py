"""The command line for the corpus jobs: `python -m duewatch.llm JOB --data-dir FOLDER [options]`."""

from duewatch.cli import main
from duewatch.llm import queries

JOBS = (
    queries.toxicity_scores,
    queries.quality_verdicts,
    queries.near_copy_classes,
    queries.document_fingerprints,
    queries.repeated_passages,
    queries.balanced_mixture,
    queries.unigram_token_counts,
    queries.piece_round_trip,
    queries.token_records,
    queries.key_shards,
)

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
