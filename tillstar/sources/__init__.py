"""Reading and writing: feeds with declared schemas, CSV, JDBC and the versioned table stores."""
