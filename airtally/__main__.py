from airtally.cli import main

raise SystemExit(main())
