"""End-to-end plans: the monitor run, reports, history and desk-wide views."""
