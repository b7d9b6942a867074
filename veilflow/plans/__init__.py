"""End-to-end jobs.  Each job function takes a session and a tables folder."""
