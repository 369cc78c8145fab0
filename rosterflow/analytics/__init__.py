"""Reports on members, request traffic and chats.

Rows are aggregated before any window function is applied, so window size is bounded by the date range or the goal
catalogue rather than by data volume. Days, hours, weeks and quarters are in UTC.
"""
