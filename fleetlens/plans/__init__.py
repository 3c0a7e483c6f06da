"""Reports at their default settings, as functions of a session and a folder."""
