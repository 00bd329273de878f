"""Multi-step jobs: workbook ingest, reports, snapshot refreshes and replicas."""
