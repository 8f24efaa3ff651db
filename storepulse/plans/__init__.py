"""Runnable jobs: the weekly refresh, the daily dashboard refresh, backfills
and the packaged reports, each reading a star folder."""
