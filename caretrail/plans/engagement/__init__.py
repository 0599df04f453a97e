"""Engagement jobs: funnel, progress, timelines and messaging."""
