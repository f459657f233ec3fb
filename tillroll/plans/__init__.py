"""Warehouse jobs: staging loads, dimensions, the sales fact, the retention
mart, checked loads, daily runs and backfills, and report entry points."""
