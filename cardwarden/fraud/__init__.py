"""Fraud detection rules, the daily report and investigation views."""
