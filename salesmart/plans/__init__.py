"""Multi-stage pipelines that remain correct if interrupted between stages."""
