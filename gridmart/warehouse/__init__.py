"""The star schema: five dimensions, three fact tables and three views."""
