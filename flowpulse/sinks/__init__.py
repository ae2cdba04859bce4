"""Writers: the partitioned task history, the availability report and the alert outbox."""
