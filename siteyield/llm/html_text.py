"""Layout-preserving extraction of visible text from HTML, in a single pass with no shuffle."""

from __future__ import annotations

import pyarrow as pa
from pyspark.sql import DataFrame

from siteyield.llm.html_layout import render
from siteyield.llm.html_tree import parse
from siteyield.llm.tasks import Columns, id_column, map_texts, text_column


def extract_text(pages: DataFrame) -> DataFrame:
    """Return each row's ``page_id`` and ``url`` with the ``title`` and visible ``text`` of its HTML.

    Block spacing, list markers and nesting, and table columns are preserved. Scripts, comments and
    content hidden by attributes or style sheets are dropped; menus and footers are visible, so they
    are kept. Malformed markup is repaired as in a browser. A null or empty page yields empty text,
    and a missing title yields null. Input rows are not deduplicated.
    """
    html_df = pages.select(
        id_column("page_id"), pages["url"].cast("string"), text_column("html")
    )
    return map_texts(
        html_df, _extract_batch, "page_id long, url string, title string, text string"
    )


def _extract_batch(block: pa.RecordBatch) -> Columns:
    titles, texts = [], []
    for html in block["text"].to_pylist():
        page = parse(html or "")
        titles.append(page.title)
        texts.append(render(page))
    return block["page_id"], block["url"], titles, texts
