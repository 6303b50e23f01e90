"""Analyses that support scoring: quality control, evaluation, linkage, relatedness and ancestry."""
