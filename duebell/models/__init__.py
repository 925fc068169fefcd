"""Predictive models for targeting reminders and planning text message volume."""
