"""Readers for the event-study inputs and for the tables the library writes."""
