"""Jobs that read and write storage: archiving, loading, migration and maintenance."""
