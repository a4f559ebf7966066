"""CLI entry point for the corpus queries: ``python -m rowsteward.llm JOB --input-dir FOLDER [options]``."""

from rowsteward.cli import main
from rowsteward.llm import queries

QUERY_GROUPS = {
    "Extracting": (queries.page_texts,),
    "Screening": (
        queries.license_notices,
        queries.secret_report,
        queries.quality_verdicts,
    ),
    "Classifying": (queries.language_predictions, queries.quality_scores),
    "Deduplicating": (queries.duplicate_documents, queries.duplicate_vectors),
    "Conversations": (
        queries.repaired_conversations,
        queries.conversation_repairs,
        queries.shared_prefixes,
    ),
    "Assembling": (
        queries.formatted_chats,
        queries.source_mixture,
        queries.packed_pieces,
    ),
}

if __name__ == "__main__":
    main(subjects=QUERY_GROUPS)
