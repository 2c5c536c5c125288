"""Scheduled batch jobs: the statistics refresh, versioned reports and the end-to-end pipeline."""
