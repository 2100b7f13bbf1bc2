SELECT * FROM {{shared/accepted_events}} WHERE source = 'app'
