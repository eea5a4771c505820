"""Fundraising, student and staffing reports."""
