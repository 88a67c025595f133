"""Operators: checks, audit rules, profiles, key handling and generators, DataFrame to DataFrame."""
