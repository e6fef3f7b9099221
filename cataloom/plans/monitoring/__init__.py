"""Monitoring reports for the harvest pipeline: scanned files, failures, parser schema drift and history."""
