"""Whole runs composed from the operators: invoice extract, vehicle load and their replays."""
