"""Report plans and data checks over the event log, as lazy DataFrame functions."""
