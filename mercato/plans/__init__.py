"""Marketplace jobs and reports: layers, indicators, analyses, audits and registries."""
