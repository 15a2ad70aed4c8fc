"""Input table schemas for the corpus jobs. The source files may contain additional columns."""

from tallyhouse.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    key=("doc_id",),
)
LABELS = Table(
    "labels", {"doc_id": "bigint", "quality": "int", "toxic": "int"}, key=("doc_id",)
)
BENCHMARK = Table("benchmark", {"item_id": "bigint", "text": "string"})
PAGES = Table(
    "pages", {"page_id": "bigint", "url": "string", "html": "string"}, key=("page_id",)
)
EMBEDDINGS = Table(
    "embeddings",
    {"vec_id": "bigint", "embedding": "array<float>", "label": "int"},
    key=("vec_id",),
)
CONVERSATIONS = Table(
    "conversations",
    {"conv_id": "bigint", "turn": "bigint", "role": "string", "text": "string"},
)
