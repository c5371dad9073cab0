"""Workforce analytics: worker calendars, pools, scorecards and identity resolution."""
