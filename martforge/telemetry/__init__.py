"""Telemetry analyses of mart job runs: steps, stages, jobs and reports.

A *step* is a named phase of the job, measured by a timing span. A *stage* is a Spark scheduler stage.
"""
