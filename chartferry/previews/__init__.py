"""Previews that apply one migration rule in isolation to a full export.

A practice signs off on rules rather than code. Each preview shows how one rule affects the
practice's data, usually with before and after values, so that an unexpected result can be traced
to the rule that caused it.
"""
