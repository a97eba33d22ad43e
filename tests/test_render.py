"""The report mail renders per entity with decodable inline SVG charts."""

import base64
import re

from stress_signals import jobs
from stress_signals.sources import tables


def test_mail_per_entity_with_inline_svg(spark, sf0001):
    mails = jobs.report_email_render(spark, sf0001).collect()
    assert len(mails) == tables.entities(spark, sf0001).count()
    with_charts = [m for m in mails if "data:image/svg+xml;base64," in m.html]
    assert with_charts
    for m in mails:
        assert m.html.startswith("<html>") and m.html.endswith("</html>")
        assert m.subject in ("[ALERT] Stress Monitor", "[STATUS] Stress Monitor")
    payload = re.search(r"base64,([A-Za-z0-9+/=]+)\"", with_charts[0].html).group(1)
    svg = base64.b64decode(payload).decode("utf-8")
    assert svg.startswith("<svg") and svg.count("<polyline") == 3
