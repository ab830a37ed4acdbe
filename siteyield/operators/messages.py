"""Build chat message payloads for alerts and for raised or withdrawn notices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from siteyield.functions.dates import date_key
from siteyield.functions.numbers import COST_DIGITS, REVENUE_DIGITS
from siteyield.operators.alerts import round_alerts, severity_order
from siteyield.operators.notices import RAISED, WITHDRAWN
from siteyield.operators.ranking import get_top_k

# Message format expected by the chat channel: number of sites shown and embed colour (red).
PREVIEW_SITES = 50
ALERT_COLOR = 15158332

SENDER = "Site yield watch"
TITLE = "Sites are spending with almost no revenue"
NOTICE_TITLE = "Low-revenue alerts were raised or withdrawn"

_PREVIEW_HEADER = "site | domain | cost | revenue"
_PREVIEW_LINE = f"%d | %s | %.{COST_DIGITS}f | %.{REVENUE_DIGITS}f"


def build_alert_digest(
    alerts: DataFrame,
    per: Sequence[str] = ("report_date",),
    preview_size: int = PREVIEW_SITES,
) -> DataFrame:
    """Build one ``message`` per group of alerts, grouped by ``per`` (by day by default).

    ``alerts`` must be unrounded and include ``destination``, ``mentions``, ``max_revenue`` and
    ``report_name``. Each message gives the total site count and previews the most severe alerts.
    """
    per = list(per)
    line = F.format_string(_PREVIEW_LINE, "site_id", "domain", "cost", "revenue").alias(
        "line"
    )
    metadata_cols = {
        "report_date",
        "destination",
        "mentions",
        "max_revenue",
        "report_name",
    } - set(per)
    previews = (
        round_alerts(get_top_k(alerts, severity_order(), preview_size, per))
        .groupBy(per)
        .agg(
            F.sort_array(F.collect_list(F.struct("place", "site_id", line))).alias(
                "shown"
            ),
            *(F.first(name).alias(name) for name in sorted(metadata_cols)),
        )
    )
    counts = alerts.groupBy(per).agg(F.count("*").alias("n_sites"))
    return previews.join(counts, per).select(
        *dict.fromkeys([*per, "report_date"]),
        "destination",
        "n_sites",
        F.array_join(F.col("shown.site_id").cast("array<string>"), ",").alias(
            "preview_site_ids"
        ),
        _build_alert_message().alias("message"),
    )


def notice_digest(
    notices: DataFrame,
    destination: str,
    mentions: str | None = None,
    preview_size: int = PREVIEW_SITES,
) -> DataFrame:
    """Build one ``message`` per ``notice_date``, with a count and preview of each notice kind."""
    line = F.format_string(
        f"%s | {_PREVIEW_LINE}",
        date_key(F.col("report_date")),
        "site_id",
        "domain",
        "cost",
        "revenue",
    )
    entry = F.struct("place", line.alias("line"))
    kind_filters = {kind: F.col("notice_kind") == kind for kind in (RAISED, WITHDRAWN)}
    preview_aggs = (
        F.sort_array(F.collect_list(F.when(cond, entry))).alias(k)
        for k, cond in kind_filters.items()
    )
    order = [F.desc("report_date"), *severity_order()]
    top_notices = get_top_k(
        notices,
        order,
        preview_size // len(kind_filters),
        ["notice_date", "notice_kind"],
    )
    previews = round_alerts(top_notices).groupBy("notice_date").agg(*preview_aggs)
    counts = notices.groupBy("notice_date").agg(
        *(F.count_if(cond).alias(f"n_{kind}") for kind, cond in kind_filters.items())
    )
    description = F.format_string(
        "The check of **%s** raised **%d** alert(s) and withdrew **%d**.",
        date_key(F.col("notice_date")),
        "n_raised",
        "n_withdrawn",
    )
    fields = [
        (F.lit(kind.title()), _table(f"day | {_PREVIEW_HEADER}", kind))
        for kind in kind_filters
    ]
    message = _build_message(NOTICE_TITLE, description, fields, F.lit(mentions))
    return previews.join(counts, "notice_date").select(
        *counts.columns,
        F.lit(destination).alias("destination"),
        message.alias("message"),
    )


def _build_alert_message() -> Column:
    description = F.format_string(
        "**%d** site(s) had a cost above 0 and revenue of at most %s on **%s**.",
        "n_sites",
        F.col("max_revenue").cast("string"),
        date_key(F.col("report_date")),
    )
    fields = [
        (
            F.format_string("The worst %d", F.size("shown")),
            _table(_PREVIEW_HEADER, "shown"),
        ),
        (F.lit("Full report"), F.col("report_name")),
    ]
    return _build_message(TITLE, description, fields, F.col("mentions"))


def _table(header: str, entries_col: str) -> Column:
    return F.concat_ws(
        "\n", F.lit("```"), F.lit(header), f"{entries_col}.line", F.lit("```")
    )


def _build_message(
    title: str,
    description: Column,
    fields: Sequence[tuple[Column, Column]],
    mentions: Column,
) -> Column:
    field_structs = (
        F.struct(name.alias("name"), value.alias("value")) for name, value in fields
    )
    embed = F.struct(
        F.lit(title).alias("title"),
        F.lit(ALERT_COLOR).alias("color"),
        description.alias("description"),
        F.array(*field_structs).alias("fields"),
    )
    return F.struct(
        F.coalesce(mentions, F.lit("")).alias("content"),
        F.lit(SENDER).alias("username"),
        F.array(embed).alias("embeds"),
    )
