"""Timetables, places, stops and routes of a bus network."""
