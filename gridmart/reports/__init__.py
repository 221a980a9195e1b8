"""Regulatory and planning reports. Those that take a `StarSchema` run on any warehouse instance."""
