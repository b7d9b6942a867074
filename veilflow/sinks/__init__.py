"""Writers: tuple text, quoted CSV, dashboard snapshots, logs, archives, stores."""
