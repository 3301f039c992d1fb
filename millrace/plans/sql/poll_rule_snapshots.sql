SELECT poll_id,
       MAP {'POINT_ID': coalesce(point_id, ''),
            'DEVICE_EAM_CODE': coalesce(device_eam_code, ''),
            'COLLECTION_POINT_CODE': coalesce(collection_point_code, ''),
            'THRESHOLD': coalesce(CAST(threshold AS VARCHAR), ''),
            'ALARM_LEVEL': coalesce(CAST(alarm_level AS VARCHAR), ''),
            'ALARM_ID': coalesce(alarm_id, ''),
            'ALARM_NAME': coalesce(alarm_name, ''),
            'ALARM_SYSTEM': coalesce(alarm_system, ''),
            'UPDATED_AT': coalesce(strftime(timezone('UTC', updated_at), '%Y-%m-%d %H:%M:%S.%g'), '')} AS attrs
FROM alarm_rule_polls
