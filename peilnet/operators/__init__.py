"""DataFrame-to-DataFrame operators: measurements, procedures, chunks, locations, wells, tasks and dossiers."""
