SELECT TIMESTAMPTZ '2026-03-12 12:00:00+00'
