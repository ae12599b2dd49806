SELECT id, arrest, updated_on, is_active FROM arrest_history WHERE is_active
