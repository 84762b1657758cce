"""The traffic data model as DataFrame functions: feed, star schema, marts and reports."""
