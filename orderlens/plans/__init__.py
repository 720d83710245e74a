"""The analyses, grouped by business area."""
