"""Warehouse jobs: builders, refresh jobs, audits and reports."""
