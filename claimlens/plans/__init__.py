"""Composed jobs: the extract-stage-load pipeline and one function per published query."""
