"""Read-only analyses: dashboards, message loss, audits, fleet health and weather."""
