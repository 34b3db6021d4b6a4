"""Command line: ``python -m aislewise.llm JOB --data-dir DIR [options]``."""

from aislewise.cli import main
from aislewise.llm import jobs

JOBS = (
    jobs.chat_training_text,
    jobs.token_file_export,
    jobs.document_token_counts,
    jobs.page_warc_export,
    jobs.bpe_round_trip,
    jobs.license_report,
    jobs.similar_documents,
    jobs.toxicity_report,
    jobs.similar_embeddings,
    jobs.contamination_report,
    jobs.repeated_passage_report,
    jobs.spelling_variant_report,
    jobs.shared_prefix_report,
)

main(jobs={job.__name__: job for job in JOBS})
