"""The report mail as HTML with inline chart images.

Each chart becomes an SVG line chart (the signal, its stress level and its
crisis level over the chart window) embedded as a base64 data URI, so the
mail needs no attachments. Points per chart are bounded by the chart window
(90 days), and an entity has at most 8 charts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WIDTH, HEIGHT = 640, 200
# Line colours: signal, stress level, crisis level.
COLOURS = ("#264653", "#e9c46a", "#9b2226")
TITLES = {
    1: "HY OAS (%)",
    2: "BBB OAS (%)",
    3: "SOFR-EFFR spread (bps)",
    4: "RRP total z-score",
    5: "HY - BBB (%)",
    6: "Repo total",
    7: "Stress score",
    8: "Stress probability (%)",
}


def _escape(c: Column) -> Column:
    for a, b in (("&", "&amp;"), ("<", "&lt;"), (">", "&gt;")):
        c = F.replace(c, F.lit(a), F.lit(b))
    return c


def _polyline(points: Column, field: str, lo: Column, hi: Column, colour: str) -> Column:
    n = F.size(points)
    span = F.when(hi > lo, hi - lo).otherwise(F.lit(1.0))
    step = F.lit(float(WIDTH)) / F.greatest(n - 1, F.lit(1))

    def xy(p, i):
        y = F.lit(float(HEIGHT)) - (p[field] - lo) / span * F.lit(float(HEIGHT - 10)) - F.lit(5.0)
        return F.concat(F.round(i * step, 1).cast("string"), F.lit(","), F.round(y, 1).cast("string"))

    # Missing points give null, which the join leaves out; the others keep their place.
    coords = F.array_join(F.transform(points, xy), " ")
    return F.concat(
        F.lit('<polyline fill="none" stroke-width="1.5" stroke="'), F.lit(colour), F.lit('" points="'), coords, F.lit('"/>')
    )


def chart_images(charts: DataFrame) -> DataFrame:
    """``(entity_id, chart, img)``: one inline SVG image tag per entity and chart."""
    per_chart = charts.groupBy("entity_id", "chart").agg(
        F.array_sort(F.collect_list(F.struct("obs_date", "value", "stress_level", "crisis_level"))).alias("pts"),
        F.least(F.min("value"), F.min("stress_level"), F.min("crisis_level")).alias("lo"),
        F.greatest(F.max("value"), F.max("stress_level"), F.max("crisis_level")).alias("hi"),
    )
    lo, hi, pts = F.col("lo"), F.col("hi"), F.col("pts")
    svg = F.concat(
        F.lit(f'<svg xmlns="http://www.w3.org/2000/svg" width="{WIDTH}" height="{HEIGHT}">'),
        _polyline(pts, "value", lo, hi, COLOURS[0]),
        _polyline(pts, "stress_level", lo, hi, COLOURS[1]),
        _polyline(pts, "crisis_level", lo, hi, COLOURS[2]),
        F.lit("</svg>"),
    )
    title = F.coalesce(
        F.element_at(F.create_map(*[x for k, v in TITLES.items() for x in (F.lit(k), F.lit(v))]), F.col("chart")),
        F.lit("Chart"),
    )
    img = F.concat(
        F.lit("<h4>"),
        title,
        F.lit('</h4><img alt="'),
        title,
        F.lit('" src="data:image/svg+xml;base64,'),
        F.regexp_replace(F.base64(F.encode(svg, "UTF-8")), r"\s", ""),
        F.lit('"/>'),
    )
    return per_chart.select("entity_id", "chart", img.alias("img"))


def _row(*cells: Column) -> Column:
    """A table row; missing cells are empty."""
    return F.concat(F.lit("<tr>"), *[x for c in cells for x in (F.lit("<td>"), _escape(F.coalesce(c, F.lit(""))), F.lit("</td>"))], F.lit("</tr>"))


def render_mail(digest: DataFrame, snapshot: DataFrame, charts: DataFrame, phrases: DataFrame) -> DataFrame:
    """``(entity_id, subject, html)`` per entity of the digest.

    ``phrases`` has a sentence on the levels of each signal of an entity. One table
    states regime and probability, then each signal with its latest value and levels.
    """
    lines = snapshot.join(phrases, ["entity_id", "signal"], "left")
    snap = lines.groupBy("entity_id").agg(
        F.array_sort(F.collect_list(F.struct("row_order", _row(F.col("label"), F.col("text"), F.col("phrase")).alias("row")))).alias("rows")
    )
    imgs = chart_images(charts).groupBy("entity_id").agg(
        F.array_sort(F.collect_list(F.struct("chart", "img"))).alias("imgs")
    )
    alerts_html = F.when(
        F.size("lines") > 0,
        F.concat(F.lit("<ul>"), F.array_join(F.transform("lines", lambda x: F.concat(F.lit("<li>"), _escape(x), F.lit("</li>"))), ""), F.lit("</ul>")),
    ).otherwise(F.lit("<p>No rule fired on this run date.</p>"))
    html = F.concat(
        F.lit("<html><body><h2>"),
        _escape(F.col("subject")),
        F.lit("</h2><table><tr><th>Signal</th><th>Latest</th><th>Levels</th></tr>"),
        _row(F.lit("Regime"), F.col("regime"), F.col("prob_text")),
        F.coalesce(F.array_join(F.transform("rows", lambda r: r.row), ""), F.lit("")),
        F.lit("</table><h3>Fired rules</h3>"),
        alerts_html,
        F.coalesce(F.array_join(F.transform("imgs", lambda r: r.img), ""), F.lit("")),
        F.lit("</body></html>"),
    )
    return (
        digest.join(snap, "entity_id", "left")
        .join(imgs, "entity_id", "left")
        .select("entity_id", "subject", html.alias("html"))
    )
