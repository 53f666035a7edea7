"""Journal log analytics: volume, messages, services, logins and requests."""
