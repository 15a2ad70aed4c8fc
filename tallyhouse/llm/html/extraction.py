"""Extract the main text of web pages, dropping menus, notices, ads, forms, comments and markup."""

from itertools import compress

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, when

from tallyhouse.llm.common.batches import text_or_empty, with_batch_columns
from tallyhouse.llm.common.sampling import draw
from tallyhouse.llm.html.blocks import extract_leaf_blocks
from tallyhouse.llm.html.examples import generate_synthetic_pages, self_labelled
from tallyhouse.llm.html.labeller import BlockLabeller

_NUM_SYNTHETIC_PAGES = 2000


def fit_labeller(
    pages: DataFrame,
    sample_size: int = 300,
    max_page_bytes: int = 200_000,
    html: str = "html",
) -> BlockLabeller:
    """Train a block labeller on synthetic layouts and weakly labelled input pages.

    Weak labels come from the `<article>` markup in a hash-based sample of `sample_size` pages,
    ignoring those over `max_page_bytes`. They adapt the model to the vocabulary and class names of
    the corpus, but training also works without any.
    """
    html_col = text_or_empty(html)
    bounded_html = (
        when(octet_length(html_col) <= max_page_bytes, html_col)
        .otherwise("")
        .alias("html")
    )
    sample = draw(pages.select(bounded_html), sample_size, "html").toArrow()
    corpus_examples = filter(None, map(self_labelled, sample["html"].to_pylist()))
    return BlockLabeller.fit(
        [*generate_synthetic_pages(_NUM_SYNTHETIC_PAGES), *corpus_examples]
    )


def extract_main_text(
    pages: DataFrame, labeller: BlockLabeller | None = None, html: str = "html"
) -> DataFrame:
    """Add a `text` column of main content blocks in document order, one per line, without a shuffle.

    Character references are decoded and whitespace within a block is collapsed; `<br>` ends a block.
    Pages of any size or depth are parsed in full. A page that is null, empty or has no main content
    yields an empty string. Rows are processed independently, including duplicates, and keep their
    columns, except that an existing `text` is replaced. An empty DataFrame stays empty.
    """
    labeller_bc = pages.sparkSession.sparkContext.broadcast(
        labeller or fit_labeller(pages, html=html)
    )

    def extract(html_batch: pa.Array) -> dict:
        return {
            "text": pa.array(
                extract_main_text_batch(html_batch.to_pylist(), labeller_bc.value),
                pa.string(),
            )
        }

    return with_batch_columns(pages, text_or_empty(html), extract, "text string")


def extract_main_text_batch(
    html_batch: list[str], labeller: BlockLabeller
) -> list[str]:
    """Return the main text of each page in a batch."""
    pages = [extract_leaf_blocks(html) for html in html_batch]
    return [
        "\n".join(block.text for block in compress(page, is_main))
        for page, is_main in zip(pages, labeller.is_main(pages))
    ]
