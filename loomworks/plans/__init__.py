"""The marketplace jobs: warehouse load, customer report, data-quality audits and analytics."""
