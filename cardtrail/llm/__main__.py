"""CLI entry point for the corpus jobs: ``python -m cardtrail.llm list`` and ``... run JOB --data FOLDER``."""

from cardtrail.cli import main
from cardtrail.llm import jobs

JOBS = (
    jobs.language_model_scores,
    jobs.benchmark_contamination,
    jobs.quality_verdicts,
    jobs.repeated_passages,
    jobs.token_totals,
    jobs.toxicity_scores,
    jobs.archived_pages,
    jobs.tokenized_documents,
    jobs.source_mix,
    jobs.near_duplicate_groups,
)

if __name__ == "__main__":
    main(offered={job.__name__: job for job in JOBS})
