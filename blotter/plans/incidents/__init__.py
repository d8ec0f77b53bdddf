"""Jobs that analyse incident records only: victims, closures, trends and patterns."""
